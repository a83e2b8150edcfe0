with replies as (
    select *, case when json_valid(payload) then payload end as doc from landed_records where feed = 'scan_reply'
)
select record_id, run_id, landed_at, doc ->> 'defaultDataSource' as data_source,
    case
        when json_type(doc) is distinct from 'OBJECT' then 'unreadable'
        when data_source is null then 'missing'
        when data_source = 'fullmakter' then 'ok'
        else 'different'
    end as outcome,
    outcome = 'ok' as succeeded
from replies
