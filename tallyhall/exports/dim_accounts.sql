select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    account, account_desc, account_3digit, account_3digit_desc, budget_level, budget_level_desc,
    account_group, account_group_desc, account_class, account_class_desc, account_total, account_total_desc,
    code as segment_code, account as code_level_4, account_3digit as code_level_3, budget_level as code_level_2_5,
    account_group as code_level_2, account_class as code_level_1, account_total as code_level_0,
    description as segment_desc, account_desc as desc_level_4, account_3digit_desc as desc_level_3,
    budget_level_desc as desc_level_2_5, account_group_desc as desc_level_2, account_class_desc as desc_level_1,
    account_total_desc as desc_level_0, 0 as is_benefit_account, has_hierarchy as _has_hierarchy
from segment_members
where segment = 'account'
