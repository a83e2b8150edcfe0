select record_id, feed, run_id, max(landed_at) over (partition by feed, run_id) as run_loaded_at, payload
from landed_records
where feed in ('registry_address', 'correction', 'custom_field')
qualify run_id = first_value(run_id) over (partition by feed order by landed_at desc, run_id desc)
