with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from vectors q
    join vectors c on c.vec_id != q.vec_id
    where q.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 5
