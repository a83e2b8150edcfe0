with held as (
    select distinct * replace (lower(trim(user_name, ' ')) as user_name)
    from role_assignments
    where coalesce(valid_from <= date '2024-12-31', true) and coalesce(valid_to >= date '2024-12-31', true)
),
units as (
    select code from structure_extracts
    where value_set = 'org_unit' and extract_date = (select max(extract_date) from structure_extracts)
),
levels as (
    select unnest([code, cost_total, cost_level_1, cost_level_2, cost_level_3, cost_level_4, cost_level_5])
    from segment_members
    where segment = 'cost_centre' and code is not null and is_latest_valid = 1 and is_sum_level = 0
),
logins as (
    select lower(trim(user_name, ' ')) as user_name, max(occurred_at) as last_login_at
    from audit_events where event_type = 'login' and occurred_at < '2025-01-01' group by 1
)
select assignment_id, user_name, role, unit, cost_centre, last_login_at,
    case
        when coalesce(user_name, '') = '' then 'no_user'
        when (role in ('reader', 'approver', 'controller')) is not true then 'unknown_role'
        when (unit in (from units) or cost_centre in (from levels)) is not true then 'no_scope'
        when row_number() over same_terms > 1 then 'duplicate'
        when last_login_at is null then 'never_logged_in'
        when last_login_at < '2024-12-01' then 'dormant'
    end as finding
from held left join logins using (user_name)
window same_terms as (partition by user_name, role, unit, cost_centre, approval_limit order by assignment_id)
qualify finding is not null
