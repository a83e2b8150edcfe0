select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    account, account_desc, account_3digit, account_3digit_desc, budget_level, budget_level_desc,
    account_group, account_group_desc, account_class, account_class_desc, account_total, account_total_desc
from segment_members
where segment = 'account' and length(code) = 12
