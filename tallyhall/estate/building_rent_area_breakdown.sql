with delivered as (
    select feed, record_id, case when json_valid(payload) then payload end as doc
    from landed_records
    qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
),
records as (
    select *, doc ->> 'id' as id from delivered where id is not null
    qualify record_id = max(record_id) over (partition by feed, id)
),
areas as (
    select id,
        doc ->> 'building' as building,
        doc ->> 'usage' as usage,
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
        doc ->> 'article' as article,
        try_cast(doc ->> 'annual_amount' as decimal(38,2)) as annual_amount,
        try_cast(regexp_extract(doc ->> 'starts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as starts,
        try_cast(regexp_extract(doc ->> 'ends', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as ends
    from records where feed = 'lease_item'
        and starts <= date '2024-12-31' and coalesce(ends >= date '2024-12-31', true)
),
figures as (
    select building, 'area' as measure, usage as category, m2 as figure from areas
    union all
    select building, if(parent is null, 'main_rent', 'sublease_rent'), article, annual_amount
    from items join leases on leases.id = items.lease
)
select building as building_id, measure, category, count(*) as n_records, coalesce(sum(figure), 0) as total,
    total::double / nullif((select sum(m2) from areas where building = f.building), 0)::double as per_m2
from figures f
where building in (select id from records where feed = 'building')
group by building, measure, category
