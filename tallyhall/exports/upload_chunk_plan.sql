with records as (
    select distinct line_id, 2 + strlen(concat(
        line_id, ',', net, ',',
        if(regexp_matches(description, '[,"\r\n]'), '"' || replace(description, '"', '""') || '"', description)
    )) as n_bytes
    from ledger_lines
)
select line_id,
    strlen('line_id,net,description') + 2 + sum(n_bytes) over (order by line_id)::bigint - n_bytes as byte_offset,
    n_bytes, byte_offset // 40000000 as first_chunk, (byte_offset + n_bytes - 1) // 40000000 as last_chunk
from records
