with posted as (
    select chapter, post, year(ledger_date)::int as yr, month(ledger_date) as posted_in, net,
        unnest(generate_series(1, 12))::int as month_no
    from (select distinct * from ledger_lines)
    join segment_members on pk = fk_state_account and segment = 'state_account'
    where ledger = 'cash' and is_voucher = 1 and ledger_date is not null
),
months as (
    select chapter, post, yr, month_no, coalesce(sum(net) filter (posted_in = month_no), 0) as month_net,
        coalesce(sum(net) filter (posted_in <= month_no), 0) as ytd_net
    from posted group by all
)
select m.*, p.ytd_net as prior_ytd_net
from months m
left join months p on p.chapter is not distinct from m.chapter and p.post is not distinct from m.post
    and p.month_no = m.month_no and p.yr = m.yr - 1
