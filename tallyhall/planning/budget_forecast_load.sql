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
)
select * from cells where feed in ('budget', 'forecast')
