with recursive delivered as (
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
listed as (
    select distinct member_id, code, parent_id, member_id = min(member_id) over (partition by code) as owns_code
    from structure_extracts
    where value_set = 'org_unit' and extract_date = (select max(extract_date) from structure_extracts)
),
units as (
    select *,
        (select coalesce(sum(fte), 0) from staff where period = '2024-12' and unit = code and owns_code) as own_fte
    from listed
),
subtrees as (
    select member_id as top, member_id as below, own_fte as fte from units
    union
    select top, member_id, own_fte from subtrees join units on parent_id = below
)
select member_id, code, own_fte, count(*) as n_units, sum(fte) as total_fte
from units join subtrees on top = member_id
group by all
