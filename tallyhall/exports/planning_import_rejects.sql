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
),
known as (
    select segment, code from segment_members
    where segment != 'state_account' or code in (select state_account from account_strings)
),
checked as (
    select * exclude (pk, sum_net), concat_ws(',',
        if(state_account_code in (select code from known where segment = 'state_account'), null, 'state_account'),
        if(account_code in (select code from known where segment = 'account'), null, 'account'),
        if(cost_centre_code in (select code from known where segment = 'cost_centre'), null, 'cost_centre'),
        if(product_code in (select code from known where segment = 'product'), null, 'product'),
        if(task_code in (select code from known where segment = 'task'), null, 'task'),
        if(common_code in (select code from known where segment = 'common'), null, 'common')
    ) as bad_segments, sum_net
    from balances
)
select * from checked where bad_segments != ''
