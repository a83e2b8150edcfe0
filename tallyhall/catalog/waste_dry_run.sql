with stored as (
    select *, lower(full_name) as object_name from db_objects where listing = 'catalog'
    qualify entry_id = max(entry_id) over (partition by object_name)
)
select object_name, object_name[-6:-3] || '-' || object_name[-2:] as drop_month,
    data_product, kind, size_bytes, last_read_at
from stored
where regexp_matches(object_name, '_drp_[0-9]{4}(0[1-9]|1[0-2])$') and right(object_name, 6) <= '202501'
