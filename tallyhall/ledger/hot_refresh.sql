select time_bucket(interval 10 minutes, posted_at) as window_start, ledger, count(*) as n_lines,
    coalesce(sum(net) filter (net > 0), 0) as debit, coalesce(sum(-net) filter (net < 0), 0) as credit
from (select distinct * from ledger_lines)
where window_start::time between time '04:00' and time '19:50'
group by all
