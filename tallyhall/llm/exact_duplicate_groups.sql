select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size, doc_id = keep_id as kept,
    sha256(coalesce(text, '')) as text_sha256
from documents
window copies as (partition by coalesce(text, ''))
