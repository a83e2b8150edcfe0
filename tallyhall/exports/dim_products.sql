select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    product, product_desc, product_group, product_group_desc, product_category, product_category_desc,
    product_type, product_type_desc, product_total, product_total_desc,
    description as segment_desc, product_desc as desc_level_4, product_group_desc as desc_level_3,
    product_category_desc as desc_level_2, product_type_desc as desc_level_1, product_total_desc as desc_level_0,
    code as segment_code, product as code_level_4, product_group as code_level_3,
    product_category as code_level_2, product_type as code_level_1, product_total as code_level_0,
    has_hierarchy as _has_hierarchy
from segment_members
where segment = 'product'
