with invoices as (
    select distinct * from invoice_versions qualify version_no = max(version_no) over (partition by invoice_id)
),
spending as (
    select year(invoice_date)::int as yr, supplier_id, count(*) as n_invoices, sum(amount) as spend
    from invoices
    where status in ('approved', 'paid') and supplier_id is not null and invoice_date is not null
    group by all having spend > 0
),
ranked as (
    select *, row_number() over largest_first as spend_rank, sum(spend) over largest_first as so_far,
        sum(spend) over (partition by yr) as all_spend
    from spending
    window largest_first as (partition by yr order by spend desc, supplier_id)
)
select yr, supplier_id, n_invoices, spend, spend_rank, so_far::double / all_spend::double as cumulative_share,
    case when so_far - spend < 0.8 * all_spend then 'A' when so_far - spend < 0.95 * all_spend then 'B' else 'C' end
        as spend_class
from ranked
