with balances as (
    select
        md5(period_name || post || '000000' || l.account || cost_centre || l.product || l.task || common) as pk,
        period_name, post || '000000' as state_account_code, l.account as account_code,
        cost_centre as cost_centre_code, l.product as product_code, l.task as task_code, common as common_code,
        sum(net) as sum_net
    from ledger_lines l
    join segment_members m on m.pk = fk_state_account and segment = 'state_account'
    where ledger = 'cash' and is_voucher = 1 and ledger_date >= date '2023-01-01'
    group by all
)
select * exclude (pk, sum_net), pk, if(pk is null, 'null_key', 'shared_key') as problem, sum_net
from balances
qualify pk is null or count(*) over (partition by pk) > 1
