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
        try_cast(doc ->> 'm2' as decimal(38,2)) as m2
    from records where feed = 'area'
),
staff as (
    select id,
        doc ->> 'unit' as unit,
        doc ->> 'building' as building,
        doc ->> 'period' as period,
        try_cast(doc ->> 'fte' as decimal(38,2)) as fte
    from records where feed = 'staff'
),
units as (
    select building as building_id, period as period_name, unit, sum(fte) as fte
    from staff
    where unit is not null and period is not null and fte > 0
        and building in (select id from records where feed = 'building')
    group by all
),
sized as (
    select *, (select sum(m2) from areas where building = building_id) as area_m2 from units
)
select *, area_m2::double / sum(fte) over (partition by building_id, period_name) as m2_per_fte,
    m2_per_fte * fte as allocated_m2
from sized
