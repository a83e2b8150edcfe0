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
select arg_min(result_id, place) as first_result_id, table_name, test_name,
    min(executed_at) as opened_at, last(next_at order by place) as resolved_at,
    count(*) as n_results, max(failures) as max_failures,
    (epoch_us(resolved_at) - epoch_us(opened_at)) / 3.6e9 as hours_to_repair
from numbered
where is_failing
group by table_name, test_name, n_good
