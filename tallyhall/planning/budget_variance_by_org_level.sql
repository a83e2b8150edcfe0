with latest as (
    select * from plan_lines
    qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
),
cells as (
    select row_id, feed, run_id, period_name, state_account, account, cost_centre, product, task, common,
        try_cast(amount as decimal(18,2)) as amount
    from latest
    where regexp_full_match(period_name, '[0-9]{4}-(0[1-9]|1[0-2])')
        and regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
    qualify row_id = max(row_id) over (
        partition by feed, run_id, period_name, state_account, account, cost_centre, product, task, common)
),
lines as (
    select distinct * from ledger_lines
),
sides as (
    select period_name, account, cost_centre, amount as budget, 0 as actual from cells where feed = 'budget'
    union all
    select period_name, account, cost_centre, 0, coalesce(net, 0) from lines where ledger = 'cash' and is_voucher = 1
),
members as (
    select code, [cost_level_1, cost_level_2, cost_level_3] as units
    from segment_members where segment = 'cost_centre' and yr = 2024
    qualify pk = min(pk) over (partition by code)
)
select org_level, units[org_level] as unit_code,
    sum(budget) as budget, sum(actual) as actual, sum(budget) - sum(actual) as variance
from (select *, unnest([1, 2, 3]) as org_level from sides)
left join members on code = cost_centre
where regexp_full_match(period_name, '2024-(0[1-9]|1[0-2])') and regexp_matches(account, '^[3-8]')
group by org_level, unit_code
