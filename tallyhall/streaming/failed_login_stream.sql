with events as (
    select app, lower(trim(user_name, ' ')) as user_name, event_id, event_type, occurred_at
    from audit_events
    where occurred_at is not null and trim(user_name, ' ') != ''
),
windowed as (
    select *, time_bucket(interval 5 minutes, occurred_at) - to_minutes(unnest([0, 5])) as window_start
    from events where event_type = 'login_failed'
)
select app, user_name, window_start, count(distinct event_id) as n_failed,
    min(occurred_at) as first_at, max(occurred_at) as last_at
from windowed
group by all
having n_failed >= 5
