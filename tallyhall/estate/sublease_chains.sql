with recursive delivered as (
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
        doc ->> 'parent' as parent,
        try_cast(doc ->> 'm2' as decimal(38,2)) as m2,
        try_cast(regexp_extract(doc ->> 'starts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as starts,
        try_cast(regexp_extract(doc ->> 'ends', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') as date) as ends
    from records where feed = 'lease'
),
chains as (
    select id, if(parent is null, 'rooted', 'orphan') as status,
        if(parent is null, id, null) as main_lease_id, if(parent is null, 0, null) as depth
    from leases where parent is null or parent not in (select id from leases)
    union all
    select l.id, status, main_lease_id, depth + 1 from chains c join leases l on l.parent = c.id
),
sublet as (
    select parent as id, sum(m2) as area from leases
    where starts <= date '2024-12-31' and coalesce(ends >= date '2024-12-31', true)
    group by parent
)
select l.id as lease_id, l.parent as parent_id, coalesce(status, 'cycle') as status, main_lease_id, depth, l.m2,
    coalesce(area, 0) as sublet_m2, coalesce(area > l.m2, false) as is_over_let,
    coalesce(coalesce(l.ends, 'infinity') > p.ends, false) as outlasts_parent
from leases l left join chains using (id) left join sublet using (id) left join leases p on p.id = l.parent
