with rules(verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) as rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') as verdict
from parsed p
left join rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
group by p.page_id, p.host, p.path
