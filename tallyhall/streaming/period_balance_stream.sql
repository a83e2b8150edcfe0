select ledger, period_name, post, l.account, cost_centre,
    count(*) as n_lines, sum(net) as sum_net, max(posted_at) as last_posted_at
from (select distinct * from ledger_lines) l
join segment_members on pk = fk_state_account and segment = 'state_account'
where is_voucher = 1 and ledger_date >= date '2023-01-01'
group by all
