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
    select feed, run_id, max(landed_at) as run_time from plan_lines where feed = 'forecast_tertial' group by all
),
editions as (
    select feed, run_id, year(run_time)::int as edition_year, ceil(month(run_time) / 4)::int as tertial
    from runs
    qualify row_number() over (partition by edition_year, tertial order by run_time desc, run_id desc) = 1
)
select row_id, edition_year, tertial, run_id,
    period_name, state_account, account, cost_centre, product, task, common, amount
from cells join editions using (feed, run_id)
