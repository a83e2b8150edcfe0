with counts as (
    select ledger, posted_at::date as posting_day, count(distinct line_id) as n from ledger_lines group by all
),
days as (
    select ledger, unnest(generate_series(min(posting_day), max(posting_day), interval 1 day))::date as posting_day
    from counts group by ledger
),
baselines as (
    select ledger, posting_day, coalesce(n, 0) as n_lines,
        list(coalesce(n, 0)) over (
            partition by ledger, weekday(posting_day) order by posting_day rows between 8 preceding and 1 preceding
        ) as earlier
    from days left join counts using (ledger, posting_day)
)
select ledger, posting_day, n_lines,
    if(len(earlier) = 8, list_avg(earlier), null) as expected,
    if(len(earlier) = 8, list_stddev_samp(earlier), null) as spread,
    coalesce(abs(n_lines - expected) > 3 * spread + 1e-9, false) as is_anomaly
from baselines
