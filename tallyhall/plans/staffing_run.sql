with delivered as (
    select feed, record_id, case when json_valid(payload) then payload end as doc
    from landed_records
    qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
),
records as (
    select *, doc ->> 'id' as id from delivered where id is not null
    qualify record_id = max(record_id) over (partition by feed, id)
),
staff as (
    select id,
        doc ->> 'unit' as unit,
        doc ->> 'period' as period,
        try_cast(doc ->> 'fte' as decimal(38,2)) as fte
    from records where feed = 'staff'
),
months as (
    select period as period_name, unit, count(*) as n_records, coalesce(sum(fte), 0) as fte
    from staff
    where unit is not null and regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
    group by all
),
dated as (
    select *, (select max(extract_date) from structure_extracts where strftime(extract_date, '%Y-%m') <= period_name)
        as in_force
    from months
)
select period_name, unit, n_records, fte, member_id, description as unit_name, parent_id
from dated
left join structure_extracts on extract_date = in_force and value_set = 'org_unit' and code = unit
qualify row_number() over (partition by period_name, unit order by member_id) = 1
