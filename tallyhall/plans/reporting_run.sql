with members as (
    select pk, segment, code, description, is_budgetable from segment_members where is_latest_valid = 1
    qualify row_number() over (partition by segment, code order by yr desc nulls last, pk) = 1
)
select string_id,
    state_account, m1.description as state_account_name,
    account, m2.description as account_name,
    cost_centre, m3.description as cost_centre_name,
    product, m4.description as product_name,
    task, m5.description as task_name,
    common, m6.description as common_name,
    is_enabled,
    (6 - list_count([m1.pk, m2.pk, m3.pk, m4.pk, m5.pk, m6.pk]))::int as n_unresolved,
    [m1.is_budgetable, m2.is_budgetable, m3.is_budgetable, m4.is_budgetable, m5.is_budgetable, m6.is_budgetable]
        is not distinct from [1, 1, 1, 1, 1, 1] as is_budgetable
from account_strings
left join members m1 on m1.segment = 'state_account' and m1.code = state_account
left join members m2 on m2.segment = 'account' and m2.code = account
left join members m3 on m3.segment = 'cost_centre' and m3.code = cost_centre
left join members m4 on m4.segment = 'product' and m4.code = product
left join members m5 on m5.segment = 'task' and m5.code = task
left join members m6 on m6.segment = 'common' and m6.code = common
