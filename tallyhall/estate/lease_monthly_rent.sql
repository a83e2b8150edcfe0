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
        doc ->> 'parent' as parent
    from records where feed = 'lease'
),
items as (
    select id,
        doc ->> 'lease' as lease,
        try_cast(doc ->> 'annual_amount' as decimal(38,2)) as annual_amount,
        try_cast(regexp_extract(doc ->> 'starts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as starts,
        try_cast(regexp_extract(doc ->> 'ends', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as ends
    from records where feed = 'lease_item'
),
months as (
    select cost_centre, parent, annual_amount, starts, least(ends, date '2035-12-31') as stops,
        unnest(generate_series(date_trunc('month', starts), stops, interval 1 month))::date as month_start
    from items join leases on leases.id = items.lease
    where annual_amount is not null and starts <= stops
),
rents as (
    select *, annual_amount::double / 12 / day(last_day(month_start))
        * (least(stops, last_day(month_start)) - greatest(starts, month_start) + 1) as rent
    from months
)
select cost_centre, month_start, count(*) as n_items,
    sum(if(parent is null, rent, 0)) as main_rent, sum(if(parent is null, 0, rent)) as sublease_rent
from rents
group by all
