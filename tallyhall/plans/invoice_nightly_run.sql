with orders as (
    select distinct po_id, supplier_id, status,
        coalesce(list_sum([line.quantity * line.unit_price::decimal(28,2) for line in po_lines]), 0) as ordered
    from purchase_orders
),
invoices as (
    select *, count(*) over invoice as n_versions, min(changed_at) over invoice as first_changed_at,
        min(changed_at) filter (status = 'paid') over invoice as paid_at
    from (select distinct * from invoice_versions)
    window invoice as (partition by invoice_id)
    qualify version_no = max(version_no) over invoice
)
select invoice_id, version_no, i.status, i.supplier_id, invoice_date, due_date, cost_centre, account, amount, po_id,
    n_versions, first_changed_at, paid_at, o.status as order_status, ordered as order_amount
from invoices i left join orders o using (po_id)
