with recursive manifest as (
    select *, lower(full_name) as object_name from db_objects where listing = 'manifest'
),
reads as (
    select distinct * from (select object_name as reader, lower(unnest(depends_on)) as input from manifest)
    where input in (select object_name from manifest)
),
stored as (
    select *, lower(full_name) as object_name from db_objects where listing = 'catalog'
    qualify entry_id = max(entry_id) over (partition by object_name)
),
needed as (
    select object_name from manifest where kind = 'report'
    union
    select input from needed join reads on reader = object_name
)
select object_name, m.kind, m.data_product, s.size_bytes, s.last_read_at
from manifest m left join stored s using (object_name)
where object_name not in (from needed)
qualify m.entry_id = max(m.entry_id) over (partition by object_name)
