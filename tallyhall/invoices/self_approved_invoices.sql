with steps as (
    select distinct *, nullif(lower(trim(handled_by, ' ')), '') as user_name from invoice_versions
)
select invoice_id, user_name, changed_at as approved_at, amount
from steps semi join (from steps where status = 'coded') using (invoice_id, user_name)
where status = 'approved'
qualify version_no = max(version_no) over (partition by invoice_id, user_name)
