with declared (feed, fields) as (
    values
        ('building', ['id', 'name', 'kind', 'address']),
        ('area', ['id', 'building', 'usage', 'm2']),
        ('lease', ['id', 'building', 'parent', 'cost_centre', 'm2', 'starts', 'ends']),
        ('lease_item', ['id', 'lease', 'article', 'annual_amount', 'starts', 'ends']),
        ('registry_address', ['id', 'street', 'house', 'postcode']),
        ('correction', ['id', 'building', 'field', 'value', 'made']),
        ('custom_field', ['id', 'building', 'field', 'value']),
        ('staff', ['id', 'unit', 'building', 'period', 'fte']),
        ('scan_reply', ['defaultDataSource', 'checks'])
),
records as (
    select feed, run_id, fields, json_keys(doc) as names, count(*) over (partition by feed, run_id) as n_records
    from (select *, case when json_valid(payload) then payload end as doc from landed_records)
    join declared using (feed)
    where json_type(doc) = 'OBJECT'
)
select feed, run_id, field, n_records, count(*) filter (list_contains(names, field)) as n_present,
    case when not list_contains(fields, field) then 'undeclared' when n_present = 0 then 'absent' else 'expected' end
        as state
from (select *, unnest(list_distinct(names || fields)) as field from records)
group by feed, run_id, field, n_records, fields
