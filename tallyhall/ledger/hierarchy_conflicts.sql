with chains as (
    select segment, yr, to_json(m) as member,
        case segment
            when 'account' then
                ['account', 'account_3digit', 'budget_level', 'account_group', 'account_class', 'account_total']
            when 'cost_centre' then
                ['cost_level_5', 'cost_level_4', 'cost_level_3', 'cost_level_2', 'cost_level_1', 'cost_total']
            when 'product' then ['product', 'product_group', 'product_category', 'product_type', 'product_total']
            when 'task' then ['task', 'task_level_3', 'task_level_2', 'task_level_1']
            when 'state_account' then ['state_account', 'post', 'chapter', 'state_total']
        end as levels
    from segment_members m
),
links as (
    select distinct segment, yr, level_name, member ->> level_name as child_code, member ->> parent_level as parent
    from (select *, unnest(levels[:-2]) as level_name, unnest(levels[2:]) as parent_level from chains)
)
select segment, yr, level_name, child_code,
    count(parent)::int as n_parents, string_agg(parent, ',' order by parent) as parents
from links
where child_code is not null
group by all
having n_parents > 1
