with entries as (
    select *, unnest(job_result.dbt_log) as entry, unnest(range(len(job_result.dbt_log)))::int as seq
    from (select distinct * from job_polls)
)
select poll_id, seq, job_id, job_name, polled_at, entry.level as log_level, entry.code, entry.msg from entries
