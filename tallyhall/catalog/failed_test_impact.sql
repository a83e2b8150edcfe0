with recursive manifest as (
    select *, lower(full_name) as object_name from db_objects where listing = 'manifest'
),
reads as (
    select distinct * from (select object_name as reader, lower(unnest(depends_on)) as input from manifest)
    where input in (select object_name from manifest)
),
states as (
    select lower(table_name) as object_name, status from test_results where status in ('pass', 'warn', 'fail', 'error')
    qualify row_number() over (partition by object_name, test_name order by executed_at desc, result_id desc) = 1
),
reached (object_name, distance, cause) using key (object_name) as (
    select distinct object_name, 0, object_name from states semi join manifest using (object_name)
    where status in ('fail', 'error')
    union all
    select reader, min(distance) + 1, min(cause) from reached join reads on input = object_name
    where reader not in (select object_name from recurring.reached)
    group by reader
)
select * from reached
