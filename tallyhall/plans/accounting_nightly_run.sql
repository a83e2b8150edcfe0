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
    select period_name, cost_centre, account, feed as side, amount from cells where feed in ('budget', 'forecast')
    union all
    select period_name, cost_centre, account, ledger, net from lines
    where is_voucher = 1 and ledger in ('cash', 'accrual')
)
select period_name, cost_centre, account,
    coalesce(sum(amount) filter (side = 'cash'), 0) as cash_net,
    coalesce(sum(amount) filter (side = 'accrual'), 0) as accrual_net,
    coalesce(sum(amount) filter (side = 'budget'), 0) as budget,
    coalesce(sum(amount) filter (side = 'forecast'), 0) as forecast,
    budget - cash_net as budget_left
from sides
group by period_name, cost_centre, account
