select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    cost_level_5, cost_level_5_desc, cost_level_4, cost_level_4_desc, cost_level_3, cost_level_3_desc,
    cost_level_2, cost_level_2_desc, cost_level_1, cost_level_1_desc, cost_total, cost_total_desc,
    code as segment_code, description as segment_desc,
    cost_total as code_level_0, cost_total_desc as desc_level_0,
    cost_level_1 as code_level_1, cost_level_1_desc as desc_level_1,
    cost_level_2 as code_level_2, cost_level_2_desc as desc_level_2,
    cost_level_3 as code_level_3, cost_level_3_desc as desc_level_3,
    cost_level_4 as code_level_4, cost_level_4_desc as desc_level_4,
    cost_level_5 as code_level_5, cost_level_5_desc as desc_level_5,
    has_hierarchy as _has_hierarchy
from segment_members
where segment = 'cost_centre'
