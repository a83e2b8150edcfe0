with posted as (
    select code as state_account, l.account, cost_centre, l.product, l.task, common,
        count(*) as n_lines, coalesce(sum(net), 0) as sum_net, max(posted_at) as last_posted_at
    from (select distinct * from ledger_lines) l
    join segment_members on pk = fk_state_account and segment = 'state_account'
    where code || l.account || cost_centre || l.product || l.task || common is not null
    group by all
)
select state_account, account, cost_centre, product, task, common,
    if(count(string_id) > 0, 'disabled', 'unlisted') as problem, n_lines, sum_net, last_posted_at
from posted left join account_strings using (state_account, account, cost_centre, product, task, common)
group by all
having count(*) filter (is_enabled = 1) = 0
