with turnover as (
    select ledger, account, nullif(regexp_extract(period_name, '^[0-9]{4}-(0[1-9]|1[0-3])$'), '') as period,
        coalesce(sum(net) filter (net > 0), 0) as debit, coalesce(sum(-net) filter (net < 0), 0) as credit
    from (select distinct * from ledger_lines)
    where is_voucher = 1
    group by all
),
periods as (
    select period from turnover where period is not null
    union
    select printf('%s-%02d', left(period, 4), month) as month_name from turnover, range(1, 13) months(month)
    where month_name <= (select max(period) from turnover)
),
cells as (
    select ledger, account, period from turnover
    union
    select ledger, account, periods.period from turnover, periods
),
balances as (
    select c.ledger, c.account, c.period, coalesce(sum(e.debit - e.credit), 0) as opening
    from cells c
    left join turnover e on e.ledger = c.ledger and e.account is not distinct from c.account
        and e.period < coalesce(c.period, 'last')
        and (left(c.account, 1) in ('1', '2') or left(e.period, 4) = left(c.period, 4))
    group by all
)
select b.ledger, b.account, b.period as period_name, opening, coalesce(t.debit, 0) as debit,
    coalesce(t.credit, 0) as credit, opening + coalesce(t.debit - t.credit, 0) as closing
from balances b
left join turnover t on t.ledger = b.ledger and t.account is not distinct from b.account
    and t.period is not distinct from b.period
where opening != 0 or t.ledger is not null
