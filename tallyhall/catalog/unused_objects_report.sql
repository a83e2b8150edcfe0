select data_product, lower(full_name) as object_name, kind, size_bytes, last_read_at
from db_objects
where listing = 'catalog' and data_product in ('account_model', 'property')
    and lower(full_name) not in (select lower(full_name) from db_objects where listing = 'manifest')
qualify entry_id = max(entry_id) over (partition by data_product, object_name)
