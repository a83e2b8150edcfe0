with steps as (
    select flow, job_name, count(distinct job_id) over step as n_attempts,
        status = 'done' and (
            job_name not in ('freshness', 'build', 'test')
            or coalesce(job_result.dbt_run_result.exception, '') = '' and job_result.dbt_run_result.success
        ) as succeeded
    from job_polls
    window step as (partition by flow, job_name, run_id)
    qualify row_number() over (step order by polled_at desc, poll_id desc) = 1
)
select flow, job_name, count(*) as n_runs, count(*) filter (n_attempts > 1) as n_retried,
    count(*) filter (n_attempts > 1 and succeeded) as n_recovered, max(n_attempts) as max_attempts
from steps
group by flow, job_name
