select cost_centre, account, count(*) as n_rows, sum(count(*)) over ()::bigint as n_total
from ledger_lines
where cost_centre is not null and account is not null
group by cost_centre, account
qualify n_rows >= 0.0005 * n_total
