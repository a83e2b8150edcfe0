with invoices as (
    select distinct * replace (coalesce(amount, 0) as amount), date '2024-12-31' - due_date as days_late
    from invoice_versions
    where changed_at < timestamp '2025-01-01'
    qualify version_no = max(version_no) over (partition by invoice_id)
)
select supplier_id, count(*) as n_invoices, sum(amount) as open_amount,
    sum(if(days_late <= 0, amount, 0)) as not_due,
    sum(if(days_late between 1 and 30, amount, 0)) as late_1_30,
    sum(if(days_late between 31 and 90, amount, 0)) as late_31_90,
    sum(if(days_late > 90, amount, 0)) as late_over_90,
    sum(if(due_date is null, amount, 0)) as no_due_date
from invoices
where coalesce(status, '') not in ('paid', 'rejected')
group by supplier_id
