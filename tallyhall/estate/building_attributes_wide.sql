with delivered as (
    select feed, record_id, case when json_valid(payload) then payload end as doc
    from landed_records
    qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
),
records as (
    select *, doc ->> 'id' as id from delivered where id is not null
    qualify record_id = max(record_id) over (partition by feed, id)
),
buildings as (
    select id,
        doc ->> 'name' as name,
        doc ->> 'kind' as kind
    from records where feed = 'building'
),
corrections as (
    select id,
        doc ->> 'building' as building,
        doc ->> 'field' as field,
        doc ->> 'value' as value,
        try_cast(regexp_extract(doc ->> 'made', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as made
    from records where feed = 'correction' and value is not null
    qualify row_number() over (partition by building, field order by made desc nulls last, record_id desc) = 1
),
custom as (
    select id,
        doc ->> 'building' as building,
        doc ->> 'field' as field,
        doc ->> 'value' as value
    from records where feed = 'custom_field'
    qualify record_id = max(record_id) over (partition by building, field)
)
select b.id as building_id, coalesce(n.value, name) as name, coalesce(k.value, kind) as kind,
    n.id is not null or k.id is not null as is_corrected,
    (select value from custom where building = b.id and field = 'energy_class') as energy_class,
    (select value from custom where building = b.id and field = 'heating') as heating,
    (select value from custom where building = b.id and field = 'access') as access
from buildings b
left join corrections n on n.building = b.id and n.field = 'name'
left join corrections k on k.building = b.id and k.field = 'kind'
