select v.invoice_id, version_no, changed_at as approved_at, count(line_id) as n_lines,
    coalesce(sum(net), 0) as booked, min(posted_at) as first_posted_at, count(line_id) > 0 as is_booked
from (select distinct * from invoice_versions where status = 'approved') v
left join (select distinct * from ledger_lines where ledger = 'accrual') l
    on l.invoice_id = v.invoice_id and posted_at between changed_at and changed_at + interval 24 hours
group by all
