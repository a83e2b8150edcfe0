with delivered as (
    select feed, record_id, case when json_valid(payload) then payload end as doc
    from landed_records
    qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
),
records as (
    select *, doc ->> 'id' as id from delivered where id is not null
    qualify record_id = max(record_id) over (partition by feed, id)
),
leases as (
    select id,
        doc ->> 'cost_centre' as cost_centre,
        try_cast(doc ->> 'm2' as decimal(38,2)) as m2,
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
    select *, (select sum(annual_amount) from items where lease = leases.id) as rent from leases
)
select cost_centre, parent is not null as is_sublease, date_trunc('quarter', ends)::date as quarter_start,
    count(*) as n_leases, coalesce(sum(m2), 0) as m2, coalesce(sum(rent), 0) as annual_rent
from rents
group by all
