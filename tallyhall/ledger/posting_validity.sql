with codes as (
    select line_id, unnest(['account', 'cost_centre', 'product', 'task', 'common']) as segment,
        unnest([account, cost_centre, product, task, common]) as code, ledger_date
    from (select distinct * from ledger_lines)
),
judged as (
    select *,
        case
            when code is null then 'missing'
            when not exists (from segment_members m where m.segment = c.segment and m.code = c.code) then 'unknown'
            when ledger_date is not null and not exists (
                from segment_members m
                where m.segment = c.segment and m.code = c.code and yr = year(ledger_date) and is_bookable = 1
                    and coalesce(bookable_from <= ledger_date, true) and coalesce(ledger_date <= bookable_to, true)
            ) then 'not_bookable'
        end as problem
    from codes c
)
select * from judged where problem is not null
