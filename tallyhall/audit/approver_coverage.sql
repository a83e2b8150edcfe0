with recursive held as (
    select * replace (lower(trim(user_name, ' ')) as user_name)
    from role_assignments
    where role in ('approver', 'controller') and trim(user_name, ' ') != ''
        and coalesce(valid_from <= date '2024-12-31', true) and coalesce(valid_to >= date '2024-12-31', true)
),
centres as (
    select code, [code, cost_total, cost_level_1, cost_level_2, cost_level_3, cost_level_4, cost_level_5] as scopes
    from segment_members
    where segment = 'cost_centre' and code is not null and is_latest_valid = 1 and is_sum_level = 0
),
units as (
    select distinct * from structure_extracts
    where value_set = 'org_unit' and extract_date = (select max(extract_date) from structure_extracts)
),
below (top, member_id, code) as (
    select code, member_id, code from units
    union
    select top, u.member_id, u.code from below b join units u on u.parent_id = b.member_id
),
reached as (
    select user_name, approval_limit, code
    from held join (select code, unnest(scopes) as scope from centres) on scope = cost_centre
    union
    select user_name, approval_limit, c.code
    from held h
    join below b on b.top = h.unit
    join unit_cost_centres l on l.unit = b.code
    join centres c on c.code = l.cost_centre
),
invoices as (
    select distinct * from invoice_versions where changed_at < '2025-01-01'
    qualify version_no = max(version_no) over (partition by invoice_id)
),
waiting as (
    select cost_centre, amount,
        not exists (from reached where code = cost_centre and (abs(amount) > approval_limit) is not true) as is_stuck
    from invoices where status in ('received', 'coded', 'on_hold')
),
approvers as (
    select code, count(distinct user_name) as n_approvers,
        first(approval_limit order by approval_limit desc nulls first) as highest_limit
    from centres left join reached using (code) group by code
)
select code as cost_centre, n_approvers, highest_limit, count(is_stuck) as n_waiting,
    count(*) filter (is_stuck) as n_stuck, coalesce(sum(amount) filter (is_stuck), 0) as stuck_amount
from approvers left join waiting on waiting.cost_centre = code
group by code, n_approvers, highest_limit
