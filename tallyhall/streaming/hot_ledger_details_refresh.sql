select distinct line_id, ledger, voucher_id, period_name, ledger_date, code as state_account_code, post, chapter,
    l.account, cost_centre, l.product, l.task, common, net
from ledger_lines l
left join segment_members on pk = fk_state_account and segment = 'state_account'
