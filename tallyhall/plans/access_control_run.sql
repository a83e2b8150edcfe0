with recursive held as (
    select * replace (lower(trim(user_name, ' ')) as user_name),
        list_position(['reader', 'approver', 'controller'], role) as strength
    from role_assignments
    where strength > 0 and trim(user_name, ' ') != ''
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
    select user_name, assignment_id, role, strength, code
    from held join (select code, unnest(scopes) as scope from centres) on scope = cost_centre
    union
    select user_name, assignment_id, role, strength, c.code
    from held h
    join below b on b.top = h.unit
    join unit_cost_centres l on l.unit = b.code
    join centres c on c.code = l.cost_centre
),
logins as (
    select lower(trim(user_name, ' ')) as user_name, max(occurred_at) as last_login_at
    from audit_events where event_type = 'login' group by 1
)
select user_name, code as cost_centre, arg_max(role, strength) as role, count(*) as n_assignments, last_login_at
from reached left join logins using (user_name)
group by user_name, code, last_login_at
