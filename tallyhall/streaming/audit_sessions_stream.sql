with events as (
    select app, lower(trim(user_name, ' ')) as user_name, event_id, event_type, occurred_at
    from audit_events
    where occurred_at is not null and trim(user_name, ' ') != ''
),
gaps as (
    select *, occurred_at > lag(occurred_at) over (partition by app, user_name order by occurred_at)
        + interval 30 minutes as follows_gap
    from events
),
numbered as (
    select *, count(*) filter (follows_gap) over (partition by app, user_name order by occurred_at) as session_no
    from gaps
)
select app, user_name, min(occurred_at) as started_at, max(occurred_at) as ended_at,
    count(distinct event_id) as n_events, count(distinct event_id) filter (event_type = 'export') as n_exports
from numbered
group by app, user_name, session_no
