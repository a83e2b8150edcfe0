with counts (test_name, n_failures) as (
    select 'net_not_null', count(*) from ledger_lines where net is null
    union all
    select 'cost_centre_not_null', count(*) from ledger_lines where cost_centre is null
    union all
    select 'line_id_unique', count(*) from (select 1 from ledger_lines group by line_id having count(*) > 1)
    union all
    select 'member_year_unique', count(*) from (
        select 1 from segment_members where code is not null and yr is not null
        group by segment, code, yr having count(*) > 1)
    union all
    select 'ledger_accepted', count(*) from ledger_lines where ledger not in ('cash', 'accrual')
    union all
    select 'state_account_exists', count(fk_state_account) from ledger_lines
    where fk_state_account not in (select pk from segment_members where segment = 'state_account')
    union all
    select 'invoice_exists', count(invoice_id) from ledger_lines
    where invoice_id not in (select invoice_id from invoice_versions)
    union all
    select 'order_exists', count(po_id) from invoice_versions where po_id not in (select po_id from purchase_orders)
    union all
    select 'voucher_balanced', count(*) from (
        select 1 from (select distinct * from ledger_lines) group by ledger, voucher_id having sum(net) != 0)
)
select *, if(n_failures = 0, 'pass', 'fail') as status from counts
