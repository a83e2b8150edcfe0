with results as (
    select *, if(row_number() over newest_first = 1, status, null) as latest
    from (select distinct * from test_results)
    window newest_first as (partition by table_name, test_name order by executed_at desc, result_id desc)
)
select table_name, count(distinct test_name) as n_tests, count(distinct run_id) as n_runs, count(*) as n_results,
    avg((status = 'pass')::int) filter (status in ('pass', 'warn', 'fail', 'error')) as pass_rate,
    count(*) filter (latest in ('fail', 'error')) as n_failing,
    case
        when bool_or(latest = 'error') then 'error'
        when bool_or(latest = 'fail') then 'fail'
        when bool_or(latest = 'warn') then 'warn'
        when bool_or(latest = 'pass') then 'pass'
        else 'unknown'
    end as last_status,
    max(executed_at) as last_executed_at
from results
group by table_name
