with measured as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) over (partition by html), page_id), null) as refers_to
    from pages
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from measured
