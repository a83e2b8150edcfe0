select pk, code, description, yr, bookable_from, bookable_to,
    is_sum_level, is_bookable, is_budgetable, is_active, is_latest_valid, has_hierarchy,
    state_account, state_account_desc, post, post_desc, chapter, chapter_desc, state_total, state_total_desc,
    code as segment_code, description as segment_desc,
    state_account as code_level_3, state_account_desc as desc_level_3,
    post as code_level_2, post_desc as desc_level_2, chapter as code_level_1, chapter_desc as desc_level_1,
    state_total as code_level_0, state_total_desc as desc_level_0,
    right(post, 2) as post_code, has_hierarchy as _has_hierarchy
from segment_members
where segment = 'state_account' and (code is null or code in (select s.state_account from account_strings s))
