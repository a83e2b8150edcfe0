with calendar as (
    select extract_date, row_number() over (order by extract_date) as extract_no,
        lead(extract_date) over (order by extract_date) as next_date
    from structure_extracts group by extract_date
),
sightings as (
    select *, extract_no - row_number() over (
        partition by member_id, value_set, code, description, parent_id, is_active order by extract_no) as stretch
    from (select distinct * from structure_extracts) join calendar using (extract_date)
),
history as (
    select member_id, min(extract_date) as valid_from, last(next_date order by extract_no) as valid_to,
        value_set, code, description, parent_id, is_active
    from sightings
    group by member_id, stretch, value_set, code, description, parent_id, is_active
)
select member_id, valid_from, valid_to, valid_to is null as is_current,
    value_set, code, description, parent_id, is_active
from history
