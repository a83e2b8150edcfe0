with lines as (
    select *, unnest([0, 1, 2, 3, 4]) as depth from (select distinct * from ledger_lines) where is_voucher = 1
),
accounts as (
    select * from segment_members where segment = 'account' qualify pk = min(pk) over (partition by code, yr)
)
select ledger, period_name, depth,
    if(depth >= 1, account_class, null) as account_class, if(depth >= 2, account_group, null) as account_group,
    if(depth >= 3, budget_level, null) as budget_level, if(depth >= 4, account_3digit, null) as account_3digit,
    count(*) as n_lines, coalesce(sum(net), 0) as sum_net
from lines left join accounts on code = lines.account and yr = year(ledger_date)
group by all
