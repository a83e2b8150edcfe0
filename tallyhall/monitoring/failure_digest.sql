with latest as (
    select * from job_polls qualify row_number() over (partition by job_id order by polled_at desc, poll_id desc) = 1
),
digests as (
    select *, [
        entry.msg for entry in coalesce(job_result.dbt_log, [])
        if entry.msg is not null and entry.level in ('warning', 'error')
    ] as lines
    from latest
    where job_name in ('freshness', 'build', 'test') and status = 'done'
        and coalesce(job_result.dbt_run_result.exception, '') = '' and job_result.dbt_run_result.success is not true
)
select job_id, flow, run_id, job_name, len(lines)::int as n_lines,
    coalesce(array_to_string(lines, chr(10)), '') as message
from digests
