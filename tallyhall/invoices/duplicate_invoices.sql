with invoices as (
    select distinct * from invoice_versions qualify version_no = max(version_no) over (partition by invoice_id)
),
keyed as (
    select *, upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')) as number_key from invoices
)
select invoice_id, first_value(invoice_id) over earlier as original_id, supplier_id, number_key, amount,
    coalesce(status = 'paid' and bool_or(status = 'paid') over earlier, false) as paid_again
from keyed
where supplier_id is not null and amount is not null and number_key != ''
window earlier as (
    partition by supplier_id, number_key, amount order by invoice_date nulls last, invoice_id
    rows between unbounded preceding and 1 preceding
)
qualify original_id is not null
