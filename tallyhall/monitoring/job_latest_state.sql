with latest as (
    select * from job_polls qualify row_number() over (partition by job_id order by polled_at desc, poll_id desc) = 1
)
select job_id, flow, run_id, job_name, polled_at,
    case
        when status = 'error' then 'error'
        when status is distinct from 'done' then 'running'
        when job_name not in ('freshness', 'build', 'test') then 'succeeded'
        when job_result.dbt_run_result.exception != '' then 'exception'
        when job_result.dbt_run_result.success is not true then 'failed'
        else 'succeeded'
    end as state,
    case state
        when 'error' then job_result.error_message
        when 'exception' then job_result.dbt_run_result.exception
    end as message
from latest
