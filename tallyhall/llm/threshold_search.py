"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are indexed in one sorted list per dimension. A query scans all lists in lockstep, each from the end
that scores highest, and scores the vectors it encounters. No unseen vector can score above the threshold: the
inner product of the query and the last values read. The scan stops once that cannot beat the k-th result. Queries
run in batches of several hundred, so each step is one matrix product, and each query stops at its own threshold.

Candidates and queries are hash partitioned into blocks of bounded size, and tasks search one pair of blocks at
a time. Neither side is broadcast or collected. Pruning saves a lot for sparse or low-dimensional vectors, and
little for dense, high-dimensional ones, whose threshold decreases slowly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from tallyhall.session import saved, shuffle_partitions

BLOCK_CANDIDATES = 16_384
BLOCK_QUERIES = 16_384
_QUERY_BATCH_SIZE = 512
_INITIAL_DEPTH = 8
_SCORE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_LIMITS = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to an integer `vector` using floor(scale * x).

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows that share an id are
    deduplicated by keeping the lexicographically largest vector.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale))
    valid_embeddings = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_candidates: int = BLOCK_CANDIDATES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`. Candidates with the query's own id are excluded.
    Ties are broken by smallest id. Shorter vectors are zero-padded, and scores are clipped to the range of
    a long.
    """
    if min(k, block_candidates, block_queries) < 1:
        raise ValueError("k and the block sizes must be at least 1.")

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _SCORE_SCHEMA.empty_table()
        vectors = _to_padded_matrix(
            pa.chunked_array(
                [*query_block["vector"].chunks, *candidate_block["vector"].chunks]
            )
        )
        index = SortedLists(
            candidate_block["vec_id"].to_numpy(), vectors[len(query_block) :]
        )
        query_ids = query_block["vec_id"].to_numpy()
        query_vectors = vectors[: len(query_block)]
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            index.search(query_ids[batch], query_vectors[batch], k) for batch in batches
        )

    queries, candidates = (
        saved(df.select("vec_id", "vector"), "vectors") for df in (queries, candidates)
    )
    n_rows = queries.count() // block_queries + 1
    n_columns = candidates.count() // block_candidates + 1
    query_blocks = queries.withColumns(
        {"row": _hash_block_id(n_rows), "column": _explode_block_ids(n_columns)}
    )
    candidate_blocks = candidates.withColumns(
        {"row": _explode_block_ids(n_rows), "column": _hash_block_id(n_columns)}
    )
    # Block pairs are compute-heavy for their size, so assign them round-robin instead of coalescing by size.
    n_partitions = min(n_rows * n_columns, shuffle_partitions(queries.sparkSession))
    partition_id = ((col("row") * n_columns + col("column")) % n_partitions).cast("int")
    query_blocks, candidate_blocks = (
        df.withColumn("task", partition_id)
        .repartitionById(n_partitions, "task")
        .groupBy("task", "row", "column")
        for df in (query_blocks, candidate_blocks)
    )
    block_top_k = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """An index over a block of integer vectors, with one list per dimension sorted ascending by that component.

    The vectors are stored in id order, which acts as an additional list for breaking ties.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._lists = np.argsort(self._vectors.T, axis=1)
        self.n_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return each query's top `k` vectors, best first, excluding its own id. `n_scored` counts random accesses."""
        shape = len(queries), min(k, len(self._ids))
        indices = np.zeros(shape, np.intp)
        scores = np.full(shape, -np.inf, self._vectors.dtype)
        active = np.arange(len(queries))
        is_unseen = np.ones(len(self._ids), bool)
        depth = 0
        while len(active) and is_unseen.any():
            # Grow the scan range with depth to limit the number of iterations.
            scan_range = slice(depth, depth := depth + max(_INITIAL_DEPTH, depth // 2))
            is_read, thresholds = self._sorted_access(queries[active], scan_range)
            new_indices = np.flatnonzero(is_read & is_unseen)
            is_unseen[new_indices] = False
            if len(new_indices):
                new_scores = self._random_access(
                    query_ids[active], queries[active], new_indices
                )
                indices[active], scores[active] = _merge_top_k(
                    indices[active], scores[active], new_indices, new_scores
                )
            kth_index = indices[active, -1]
            kth_score = scores[active, -1]
            active = active[
                (thresholds > kth_score)
                | (thresholds == kth_score) & (depth < kth_index)
            ]
        rows, ranks = np.nonzero(scores > -np.inf)
        result_columns = [
            query_ids[rows],
            self._ids[indices[rows, ranks]],
            scores[rows, ranks].astype(np.int64),
        ]
        return pa.table(result_columns, schema=_SCORE_SCHEMA)

    def _sorted_access(
        self, queries: np.ndarray, scan_range: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the vectors in `scan_range` and each query's upper bound on scores beyond it."""
        highest = self._lists[:, ::-1][:, scan_range]
        lowest = self._lists[:, scan_range]
        is_read = np.zeros(len(self._ids), bool)
        for indices in (
            highest[(queries > 0).any(axis=0)],
            lowest[(queries < 0).any(axis=0)],
            scan_range,
        ):
            is_read[indices] = True
        high, low = (
            self._vectors[indices[:, -1], np.arange(len(indices))]
            for indices in (highest, lowest)
        )
        return is_read, _clip_to_int64(
            np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        )

    def _random_access(
        self, query_ids: np.ndarray, queries: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Compute full scores for the vectors at `indices`, one row per query. Self-matches score -inf."""
        self.n_scored += len(queries) * len(indices)
        scores = _clip_to_int64(queries @ self._vectors[indices].T)
        ids = self._ids[indices]
        columns = np.searchsorted(ids, query_ids) % len(indices)
        is_self_match = ids[columns] == query_ids
        scores[is_self_match, columns[is_self_match]] = -np.inf
        return scores


def _merge_top_k(
    indices: np.ndarray,
    scores: np.ndarray,
    new_indices: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's top k. `new_indices` must be ascending. Mutates `new_scores`."""
    rows = np.arange(len(indices))
    k = indices.shape[1]
    all_indices, all_scores = [indices], [scores]
    for _ in range(min(k, len(new_indices))):
        columns = new_scores.argmax(axis=1)
        max_scores = new_scores[rows, columns]
        if (max_scores < scores[:, -1]).all():
            break
        all_indices.append(new_indices[columns])
        all_scores.append(max_scores)
        new_scores[rows, columns] = -np.inf
    indices = np.column_stack(all_indices)
    scores = np.column_stack(all_scores)
    order = np.lexsort((indices, -scores))[:, :k]
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return expr(f"explode(sequence(0L, {n_blocks - 1}L))")


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as zero-padded rows, using the fastest dtype that keeps their inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    bound = (
        matrix.shape[1]
        * max(int(matrix.max(initial=0)), -int(matrix.min(initial=0))) ** 2
    )
    return matrix.astype(
        np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
