select ledger, voucher_id, min(ledger_date) as voucher_date, count(*) as n_lines,
    coalesce(sum(net) filter (net > 0), 0) as debit, coalesce(sum(-net) filter (net < 0), 0) as credit,
    debit = credit as is_balanced, max(loaded_at) as last_loaded_at
from (select distinct * from ledger_lines)
where is_voucher = 1
group by ledger, voucher_id
