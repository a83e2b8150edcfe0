select pk, segment, code, description, yr, code is null as is_unknown
from segment_members
where code is null
    or segment = 'state_account' and code in (select s.state_account from account_strings s)
    or segment = 'account' and code in (select s.account from account_strings s)
    or segment = 'cost_centre' and code in (select s.cost_centre from account_strings s)
    or segment = 'product' and code in (select s.product from account_strings s)
    or segment = 'task' and code in (select s.task from account_strings s)
    or segment = 'common' and code in (select s.common from account_strings s)
