with lines as (
    select distinct line_id, ledger, period_name, net,
        posted_at::date - last_day(try_cast(replace(period_name, '-13', '-12') || '-01' as date)) - 10 as days_late
    from ledger_lines
    where is_voucher = 1 and regexp_full_match(period_name, '[1-9][0-9]{3}-(0[1-9]|1[0-3])')
)
select ledger, period_name, count(*) as n_lines, count(*) filter (days_late > 0) as n_late,
    coalesce(sum(net) filter (days_late > 0 and net > 0), 0) as late_debit,
    coalesce(sum(-net) filter (days_late > 0 and net < 0), 0) as late_credit,
    greatest(max(days_late), 0) as most_days_late
from lines
group by all
