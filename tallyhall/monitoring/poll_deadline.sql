with jobs as (
    select job_id, flow, job_name, polled_at as started_at,
        polled_at + to_hours(
            case when job_name not in ('freshness', 'build', 'test') then 8 when flow = 'invoice' then 4 else 2 end
        ) as deadline
    from job_polls
    qualify row_number() over (partition by job_id order by polled_at, poll_id) = 1
)
select j.*,
    coalesce(status, if(deadline < (select max(polled_at) from job_polls), 'timed_out', 'running')) as outcome,
    coalesce(polled_at, if(deadline < (select max(polled_at) from job_polls), deadline, null)) as decided_at
from jobs j
left join job_polls p on p.job_id = j.job_id and status in ('done', 'error') and polled_at <= deadline
qualify row_number() over (partition by j.job_id order by polled_at, poll_id) = 1
