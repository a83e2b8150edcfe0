with invoices as (
    select distinct * from invoice_versions qualify version_no = max(version_no) over (partition by invoice_id)
),
sums as (
    select invoice_id, version_no, status, amount, coalesce(sum(net) filter (ledger = 'accrual'), 0) as booked,
        coalesce(sum(net) filter (ledger = 'cash'), 0) as paid_out
    from invoices full join (select distinct * from ledger_lines where invoice_id is not null) using (invoice_id)
    group by all
)
select * exclude (version_no),
    case
        when version_no is null then 'unknown_invoice'
        when amount is null then 'no_amount'
        when booked != if(status in ('approved', 'paid'), amount, 0) then 'booking_differs'
        when paid_out != if(status = 'paid', amount, 0) then 'payment_differs'
        else 'reconciled'
    end as outcome
from sums
