with recursive approvals as (
    select distinct invoice_id, version_no, nullif(lower(trim(handled_by, ' ')), '') as user_name, cost_centre, amount,
        changed_at::date as day,
        (select max(extract_date) from structure_extracts where extract_date <= changed_at::date) as in_force
    from invoice_versions where status = 'approved'
),
units as (select distinct * from structure_extracts where value_set = 'org_unit'),
above (extract_date, cost_centre, code, parent_id) as (
    select extract_date, cost_centre, code, parent_id from units join unit_cost_centres on unit = code
    union
    select u.extract_date, cost_centre, u.code, u.parent_id
    from above a join units u on u.extract_date = a.extract_date and u.member_id = a.parent_id
),
levels as (
    select code, yr,
        unnest([code, cost_total, cost_level_1, cost_level_2, cost_level_3, cost_level_4, cost_level_5]) as scope
    from segment_members where segment = 'cost_centre'
),
held as (
    select a.*, assignment_id, approval_limit,
        exists (from levels where code = a.cost_centre and yr = year(a.day) and scope = r.cost_centre)
        or exists (from above b where extract_date = in_force and b.cost_centre = a.cost_centre and code = r.unit)
            as covers
    from approvals a
    left join role_assignments r on lower(trim(r.user_name, ' ')) = a.user_name and role in ('approver', 'controller')
        and coalesce(valid_from <= a.day, true) and coalesce(valid_to >= a.day, true)
)
select invoice_id, version_no, user_name, cost_centre, amount,
    case
        when count(assignment_id) = 0 then 'no_role'
        when not bool_or(covers) then 'out_of_scope'
        when bool_and(coalesce(abs(amount) > approval_limit, false)) filter (covers) then 'over_limit'
        else 'authorised'
    end as outcome
from held
group by invoice_id, version_no, user_name, cost_centre, amount
