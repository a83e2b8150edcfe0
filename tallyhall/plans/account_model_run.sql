with extracts as (
    select distinct * from structure_extracts
),
versions as (
    select member_id, year(extract_date)::int as yr, extract_date as as_of,
        value_set, code, description, parent_id, is_active
    from extracts
    qualify extract_date = max(extract_date) over (partition by member_id, yr)
),
flagged as (
    select *,
        exists (
            from extracts e where extract_date = as_of and e.parent_id = v.member_id and e.member_id != v.member_id
        ) as has_child,
        exists (
            from extracts e where extract_date = as_of and e.member_id = v.parent_id and e.member_id != v.member_id
        ) as has_parent
    from versions v
)
select * exclude (has_child, has_parent), has_child::int as is_sum_level,
    (has_child or has_parent)::int as has_hierarchy,
    (yr = max(yr) over (partition by member_id))::int as is_latest_valid
from flagged
