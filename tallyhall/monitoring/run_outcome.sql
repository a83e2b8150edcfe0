with latest as (
    select flow, run_id, job_name,
        case
            when status = 'error' then 'error'
            when status is distinct from 'done' then 'running'
            when job_name not in ('freshness', 'build', 'test') then 'succeeded'
            when job_result.dbt_run_result.exception != '' then 'exception'
            when job_result.dbt_run_result.success is not true then 'failed'
            else 'succeeded'
        end as state
    from job_polls
    qualify row_number() over (partition by flow, run_id, job_name order by polled_at desc, poll_id desc) = 1
),
runs as (
    select flow, run_id, count(distinct job_id) as n_attempts,
        min(polled_at) as started_at, max(polled_at) as last_polled_at,
        case flow
            when 'invoice' then ['invoice', 'invoice_ko', 'invoice_poheader', 'invoice_polines', 'freshness', 'build']
            when 'audit_log' then ['invoicing', 'planning', 'freshness', 'test']
        end as jobs
    from job_polls group by flow, run_id
),
listed as (
    select * replace (coalesce(state, 'not_started') as state), list_position(jobs, job_name) as place
    from (select *, unnest(jobs) as job_name from runs) left join latest using (flow, run_id, job_name)
)
select flow, run_id, coalesce(arg_min(state, place) filter (state != 'succeeded'), 'succeeded') as outcome,
    arg_min(job_name, place) filter (state != 'succeeded') as stopped_job,
    count(*) filter (state = 'succeeded')::int as n_succeeded, n_attempts, started_at, last_polled_at
from listed
group by all
