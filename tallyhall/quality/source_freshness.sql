with deliveries (table_name, feed, loaded_at) as (
    select 'ledger_lines', 'all', max(loaded_at) from ledger_lines
    union all select 'invoice_versions', 'all', max(loaded_at) from invoice_versions
    union all select 'purchase_orders', 'all', max(loaded_at) from purchase_orders
    union all select 'audit_events', app, loaded_at from audit_events
    union all select 'plan_lines', feed, landed_at from plan_lines
    union all select 'landed_records', feed, landed_at from landed_records
    union all select 'audit_events', unnest(['invoicing', 'planning']), null
    union all select 'plan_lines', unnest(['budget', 'forecast']), null
)
select table_name, feed, max(loaded_at) as last_loaded_at,
    (epoch_us(timestamp '2025-01-01 06:00:00') - epoch_us(last_loaded_at)) / 1e6 as age_seconds,
    case when age_seconds <= 24 * 3600 then 'pass' when age_seconds <= 48 * 3600 then 'warn' else 'error' end as status
from deliveries
group by table_name, feed
