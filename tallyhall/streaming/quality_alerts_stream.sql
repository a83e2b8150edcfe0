with verdicts as (
    select distinct *, status in ('fail', 'error') as is_failing
    from test_results where status in ('pass', 'warn', 'fail', 'error')
)
select table_name, test_name, if(is_failing, 'open', 'cleared') as alert, result_id, status, executed_at,
    count(*) filter (is_failing) over test as n_failed,
    max(executed_at) filter (is_failing) over test as last_failed_at
from verdicts
window test as (partition by table_name, test_name)
qualify n_failed > 0 and row_number() over (test order by executed_at desc, result_id desc) = 1
