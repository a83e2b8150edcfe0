with latest as (
    select * from job_polls
    qualify row_number() over (partition by flow, run_id, job_name order by polled_at desc, poll_id desc) = 1
),
expected as (
    select distinct flow, run_id, unnest(case flow
        when 'invoice' then ['invoice', 'invoice_ko', 'invoice_poheader', 'invoice_polines']
        when 'audit_log' then ['invoicing', 'planning']
    end) as job_name
    from job_polls
)
select flow, run_id, count(*)::int as n_expected,
    count(*) filter (status = 'done')::int as n_done, count(*) filter (status = 'error')::int as n_failed,
    count(poll_id)::int - n_done - n_failed as n_running, count(*) filter (poll_id is null)::int as n_missing,
    n_done = n_expected as ready
from expected left join latest using (flow, run_id, job_name)
group by flow, run_id
