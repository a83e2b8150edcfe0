with first_fetches as (
    select *, case when json_valid(details) then details end as doc
    from audit_events
    qualify row_number() over (partition by event_id order by loaded_at) = 1
)
select event_id, app, occurred_at, lower(trim(user_name, ' ')) as user_name, event_type, object_ref,
    doc ->> 'ip' as ip, doc ->> 'client' as client, try_cast(doc ->> 'rows' as bigint) as n_exported, loaded_at
from first_fetches
where occurred_at <= loaded_at and event_type is not null and trim(user_name, ' ') != ''
