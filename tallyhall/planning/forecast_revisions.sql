with cells as (
    select row_id, feed, run_id, period_name, state_account, account, cost_centre, product, task, common,
        try_cast(amount as decimal(18,2)) as amount
    from plan_lines
    where regexp_full_match(period_name, '[0-9]{4}-(0[1-9]|1[0-2])')
        and regexp_full_match(trim(amount, ' '), '-?[0-9]{1,16}([.][0-9]{1,2})?')
    qualify row_id = max(row_id) over (
        partition by feed, run_id, period_name, state_account, account, cost_centre, product, task, common)
),
runs as (
    select run_id, lag(run_id) over (order by max(landed_at), run_id) as previous_run_id
    from plan_lines where feed = 'forecast' group by run_id
)
select r.run_id, cost_centre, account, previous_run_id,
    sum(if(c.run_id = previous_run_id, amount, 0)) as old_total,
    sum(if(c.run_id = r.run_id, amount, 0)) as new_total,
    new_total - old_total as revision
from runs r
join cells c on feed = 'forecast' and c.run_id in (r.run_id, previous_run_id)
where previous_run_id is not null
group by r.run_id, cost_centre, account, previous_run_id
having revision != 0
