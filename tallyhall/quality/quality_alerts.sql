with verdicts as (
    select distinct *, status in ('fail', 'error') as is_failing
    from test_results where status in ('pass', 'warn', 'fail', 'error')
),
numbered as (
    select *, row_number() over test as place, lead(executed_at) over test as next_at,
        count(*) filter (not is_failing) over test as n_good
    from verdicts
    window test as (partition by table_name, test_name order by executed_at, result_id)
)
select table_name, test_name, result_id, run_id, executed_at, status, failures,
    count(*) over stretch as n_failing, min(executed_at) over stretch as failing_since, n_failing = 1 as is_new
from numbered
where is_failing
window stretch as (partition by table_name, test_name, n_good)
qualify next_at is null
