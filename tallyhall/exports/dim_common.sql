select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    description as segment_desc, code as segment_code, has_hierarchy as _has_hierarchy
from segment_members
where segment = 'common'
