with stays as (
    select *, lead(epoch_us(changed_at)) over (partition by invoice_id order by version_no) - epoch_us(changed_at) as us
    from (select distinct * from invoice_versions)
)
select status, cost_centre, date_trunc('month', changed_at)::date as month_start,
    count(*) as n_stays, count(*) filter (us is null) as n_open,
    avg(if(us < 0, 0, us)) / 3.6e9 as mean_hours, max(if(us < 0, 0, us)) / 3.6e9 as max_hours
from stays
where status in ('received', 'coded', 'on_hold', 'approved')
group by all
