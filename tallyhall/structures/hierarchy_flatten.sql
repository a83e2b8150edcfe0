with recursive members as (
    select distinct * from structure_extracts where extract_date = (select max(extract_date) from structure_extracts)
),
rooted as (
    select member_id, [member_id] as ids, [code] as codes from members where parent_id is null
    union all
    select m.member_id, list_append(ids, m.member_id), list_append(codes, code)
    from rooted r join members m on parent_id = r.member_id
),
orphans as (
    select member_id from members where parent_id not in (select member_id from members)
    union all
    select m.member_id from orphans o join members m on parent_id = o.member_id
)
select member_id, value_set, code,
    case when ids is not null then 'rooted' when member_id in (from orphans) then 'orphan' else 'cycle' end as status,
    ids[1] as root_id, (len(ids) - 1)::int as depth, array_to_string(ids, '/') as path,
    codes[1] as level_0, codes[2] as level_1, codes[3] as level_2,
    codes[4] as level_3, codes[5] as level_4, codes[6] as level_5
from members left join rooted using (member_id)
