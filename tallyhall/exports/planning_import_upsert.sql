with keyed as (
    select
        md5(period_name || post || '000000' || l.account || cost_centre || l.product || l.task || common) as pk,
        net, loaded_at < timestamp '2024-12-15' as is_earlier
    from ledger_lines l
    join segment_members m on m.pk = fk_state_account and segment = 'state_account'
    where ledger = 'cash' and is_voucher = 1 and ledger_date >= date '2023-01-01'
)
select pk, sum(net) filter (is_earlier) as old_net, sum(net) as new_net,
    case
        when not bool_or(is_earlier) then 'inserted'
        when old_net is not distinct from new_net then 'unchanged'
        else 'updated'
    end as import_action
from keyed
where pk is not null
group by pk
