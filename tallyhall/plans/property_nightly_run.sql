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
        doc ->> 'kind' as kind,
        doc ->> '$.address.postcode' as postcode
    from records where feed = 'building'
),
areas as (
    select id,
        doc ->> 'building' as building,
        try_cast(doc ->> 'm2' as decimal(38,2)) as m2
    from records where feed = 'area'
),
leases as (
    select id,
        doc ->> 'building' as building,
        doc ->> 'parent' as parent,
        try_cast(regexp_extract(doc ->> 'starts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as starts,
        try_cast(regexp_extract(doc ->> 'ends', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as ends
    from records where feed = 'lease' and starts <= date '2024-12-31' and coalesce(ends >= date '2024-12-31', true)
),
items as (
    select id,
        doc ->> 'lease' as lease,
        try_cast(doc ->> 'annual_amount' as decimal(38,2)) as annual_amount,
        try_cast(regexp_extract(doc ->> 'starts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as starts,
        try_cast(regexp_extract(doc ->> 'ends', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as ends
    from records where feed = 'lease_item'
        and starts <= date '2024-12-31' and coalesce(ends >= date '2024-12-31', true)
),
rents as (
    select building, parent, annual_amount from items join leases on leases.id = items.lease
)
select id as building_id, name, kind, postcode,
    (select coalesce(sum(m2), 0) from areas where building = b.id) as area_m2,
    (select count(*) from leases where building = b.id and parent is null) as n_main_leases,
    (select count(*) from leases where building = b.id and parent is not null) as n_subleases,
    (select coalesce(sum(annual_amount), 0) from rents where building = b.id and parent is null) as annual_cost,
    (select coalesce(sum(annual_amount), 0) from rents where building = b.id and parent is not null) as sublease_income
from buildings b
