with links as (
    select *, unnest(['supplier', 'customer']) as party_kind, unnest([supplier_id, customer_id]) as party_id
    from (select distinct * from ledger_lines)
)
select ledger, voucher_id, party_kind, party_id, count(*) as n_lines, coalesce(sum(net), 0) as sum_net,
    count(*) over (partition by ledger, voucher_id) as n_parties
from links
where party_id is not null
group by ledger, voucher_id, party_kind, party_id
