with places as (
    select *, unnest(if(len(po_lines) > 0, generate_series(1, len(po_lines)), [0]))::int as line_pos
    from (select distinct * from purchase_orders)
),
lines as (
    select po_id, line_pos, supplier_id, cost_centre, order_date, status, unnest(po_lines[line_pos]) from places
)
select *, (quantity * unit_price::decimal(28,2))::decimal(38,2) as line_amount,
    coalesce(sum(line_amount) over (partition by po_id), 0) as order_amount
from lines
