with invoices as (
    select distinct * from invoice_versions qualify version_no = max(version_no) over (partition by invoice_id)
),
orders as (
    select distinct po_id, supplier_id, status,
        coalesce(list_sum([line.quantity * line.unit_price::decimal(28,2) for line in po_lines]), 0) as ordered
    from purchase_orders
)
select po_id, ordered, coalesce(sum(amount), 0) as invoiced, count(invoice_id) as n_invoices,
    count(*) filter (i.supplier_id != o.supplier_id) as n_other_supplier,
    case
        when ordered is null then 'unknown_order'
        when n_invoices = 0 then 'not_invoiced'
        when invoiced > ordered then 'over'
        when invoiced < ordered then 'under'
        else 'matched'
    end as outcome
from (from invoices where status is distinct from 'rejected' and po_id is not null) i
full join orders o using (po_id)
group by po_id, ordered
