with recursive manifest as (
    select *, lower(full_name) as object_name from db_objects where listing = 'manifest'
),
reads as (
    select distinct * from (select object_name as reader, lower(unnest(depends_on)) as input from manifest)
    where input in (select object_name from manifest)
),
upstream as (
    select reader, input from reads
    union
    select u.reader, r.input from upstream u join reads r on r.reader = u.input
),
blocked as (
    select reader from upstream where input in (select reader from upstream where reader = input)
),
walks as (
    select object_name, 0 as steps from manifest where object_name not in (from blocked)
    union
    select reader, steps + 1 from walks join reads on input = object_name where reader not in (from blocked)
)
select object_name, (select count(*)::int from reads where reader = object_name) as n_inputs,
    max(steps) as wave, wave is null as is_blocked
from manifest left join walks using (object_name)
group by object_name
