select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    task, task_desc, task_level_3, task_level_3_desc, task_level_2, task_level_2_desc,
    task_level_1, task_level_1_desc, funding_source, categorisation, product_area, owner_cost_centre,
    owner_cost_centre as responsible_cost_centre, product_area as main_responsible,
    description as segment_desc, task_level_1_desc as desc_level_0, task_level_2_desc as desc_level_1,
    task_level_3_desc as desc_level_2, task_desc as desc_level_3,
    code as segment_code, task_level_1 as code_level_0, task_level_2 as code_level_1,
    task_level_3 as code_level_2, task as code_level_3, has_hierarchy as _has_hierarchy
from segment_members
where segment = 'task'
