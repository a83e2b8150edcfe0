with runs as (
    select feed, run_id, lag(run_id) over (partition by feed order by max(landed_at), run_id) as previous_run_id,
        count(*) as n_rows
    from plan_lines group by feed, run_id
),
cells as (
    select feed, run_id, to_json([period_name, state_account, account, cost_centre, product, task, common]) as cell,
        arg_max(to_json([amount, remark]), row_id) as content
    from plan_lines group by all
),
compared as (
    select r.feed, r.run_id, previous_run_id, n_rows, cell,
        any_value(content) filter (c.run_id = r.run_id) as new_content,
        any_value(content) filter (c.run_id = previous_run_id) as old_content
    from runs r join cells c on c.feed = r.feed and c.run_id in (r.run_id, previous_run_id)
    group by all
)
select feed, run_id, previous_run_id, n_rows,
    count(*) filter (old_content is null) as n_added, count(*) filter (new_content is null) as n_removed,
    count(*) filter (old_content != new_content) as n_changed, count(*) filter (old_content = new_content) as n_same
from compared
group by all
