with latest as (
    select *,
        case flow
            when 'invoice' then ['invoice', 'invoice_ko', 'invoice_poheader', 'invoice_polines', 'freshness', 'build']
            when 'audit_log' then ['invoicing', 'planning', 'freshness', 'test']
        end as jobs
    from job_polls
    qualify row_number() over (partition by flow, run_id, job_name order by polled_at desc, poll_id desc) = 1
),
closings as (
    select flow, run_id, [
        entry.msg for entry in coalesce(job_result.dbt_log, [])
        if entry.msg is not null and (entry.code = 'E047' or flow = 'audit_log' and entry.code = 'Q007')
    ] as lines
    from latest
    where list_contains(jobs, job_name) and status = 'done' and (
        job_name not in ('freshness', 'build', 'test')
        or coalesce(job_result.dbt_run_result.exception, '') = '' and job_result.dbt_run_result.success)
    qualify count(*) over (partition by flow, run_id) = len(jobs) and job_name = jobs[-1]
),
digests as (
    select *, concat_ws(chr(10), '```', coalesce(array_to_string(lines, chr(10)), ''), '```') as fenced from closings
)
select flow, run_id, len(lines)::int as n_lines,
    concat_ws(chr(10), 'Resultat fra kjøringen:', 'dbt test:', fenced,
        if(flow = 'invoice', 'dbt run:' || chr(10) || fenced, null)) as summary
from digests
