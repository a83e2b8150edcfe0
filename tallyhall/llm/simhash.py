"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is treated as a ring of `max_distance + 1` segments. If two fingerprints differ in at most
`max_distance` bits, then by the pigeonhole principle they match on some segment that is followed by at most
two differing bits in the next two segments. The 23 bits after that segment therefore share a Golay-code
fuzzy key. The bucket key combines a segment's exact bits with one such fuzzy key, making it about 150 times as
selective as the segment alone. A self-join on bucket produces candidate pairs, verified by Hamming distance.

A large cluster of near duplicates creates an oversized bucket, whose pair count would grow quadratically.
Members of oversized buckets are instead linked through their midpoints, which takes linear work and yields
exactly the same connected components. Identical fingerprints are deduplicated into one node up front.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    struct,
    when,
)

from tallyhall.llm.components import connected_components
from tallyhall.llm.corpus import (
    document_id,
    select_documents,
    text_checksum,
    text_or_empty,
)
from tallyhall.llm.golay import WORD_BITS, GolayCode, generate_bit_masks
from tallyhall.llm.tasks import map_rows
from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved
from tallyhall.sources.literals import nested_literal

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 16
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hexadecimal), `component_id`, `kept` and `checksum` for each row.

    Documents are linked when their fingerprints are within Hamming distance `max_distance` (at most 4).
    `component_id` is the smallest id in the connected component, and `kept` flags that document. Null texts and
    texts with no words have fingerprint zero and are linked like any other. Null ids sort first, ties on id
    are broken by checksum, and duplicate rows get the same result.
    Buckets larger than `max_bucket_size` are linked through midpoints; this setting never changes the result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 4:
        raise ValueError(
            "A shingle has at least one word, and the distance is between 0 and 4 bits."
        )

    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, checksum, compute_simhash(text, shingle_words))
            for doc_id, checksum, text in rows
        )

    texts = docs.select(document_id(), text_checksum(), text_or_empty().cast("binary"))
    hashed = saved(
        map_rows(texts, hash_texts, "doc_id long, checksum long, node long"),
        "fingerprints",
    )
    components = connected_components(
        link_similar_fingerprints(
            hashed.select("node").distinct(), max_distance, max_bucket_size
        )
    )

    doc_key = struct("doc_id", "checksum")
    groups = hashed.groupBy("node").agg(
        F.min(doc_key).alias("first"), count("*").alias("n_rows")
    )
    duplicates = saved(
        lookup_join(groups, components, ["node"]).filter(
            "n_rows > 1 or component is not null"
        ),
        "shared",
    )
    min_keys = (
        duplicates.filter("component is not null")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_docs = lookup_join(duplicates, min_keys, ["component"]).select(
        "node", coalesce("leader", "first").alias("keeper")
    )
    canonical_key = coalesce("keeper", doc_key)
    return lookup_join(hashed, canonical_docs, ["node"]).select(
        "doc_id",
        format_string("%016x", "node").alias("fingerprint"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
        "checksum",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each near-duplicate group."""
    return select_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect the distinct `node` fingerprints within `max_distance` bits, possibly transitively."""

    def to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = GolayCode()
        for batch in batches:
            for members, buckets in _assign_buckets(
                batch["node"].to_numpy(), max_distance, code
            ):
                yield pa.record_batch({"node": members, "bucket": buckets})

    members = nodes.mapInArrow(to_buckets, "node long, bucket long")
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    collisions = saved(
        lookup_join(members, bucket_sizes, ["bucket"], "inner"), "buckets"
    )

    small_buckets = collisions.filter(col("size") <= max_bucket_size)
    pairs = small_buckets.selectExpr("bucket", "node as one").join(
        small_buckets.selectExpr("bucket", "node as other"), "bucket"
    )
    edges = pairs.filter(
        f"one < other and bit_count(one ^ other) <= {max_distance}"
    ).select("one", "other")
    return edges.union(
        _link_via_midpoints(
            collisions.filter(col("size") > max_bucket_size), max_distance
        )
    )


def _assign_buckets(
    fingerprints: np.ndarray, max_distance: int, code: GolayCode
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and their bucket keys for each segment. At distance 0, the key is the fingerprint."""
    if not max_distance:
        yield fingerprints, fingerprints
        return
    bits = fingerprints.view(np.uint64)
    bounds = [64 * segment // (max_distance + 1) for segment in range(max_distance + 2)]
    for segment, (start, end) in enumerate(pairwise(bounds)):
        rotated = bits >> start | bits << (64 - start) % 64
        width = end - start
        indices, codewords = code.fuzzy_keys(rotated >> width & (1 << WORD_BITS) - 1)
        segment_bits = (rotated[indices] & (1 << width) - 1).astype(np.int64)
        yield fingerprints[indices], segment_bits << 16 | codewords << 4 | segment


def _link_via_midpoints(members: DataFrame, max_distance: int) -> DataFrame:
    """Connect bucket members within `max_distance` bits without pairwise comparisons.

    Any two such fingerprints have a midpoint in Hamming space. Every fingerprint within ceil(max_distance / 2)
    of that midpoint is within `max_distance` of every fingerprint within floor(max_distance / 2) of it, so one
    of the latter can serve as the hub for all. A midpoint's neighbourhood is bounded: 65 values at distance 2.
    Only bits that vary within a fingerprint's buckets need to be flipped to reach a midpoint.
    """
    buckets = members.groupBy("bucket").agg(
        expr("bit_or(node) ^ bit_and(node) as varying")
    )
    nodes = (
        lookup_join(members, buckets, ["bucket"])
        .groupBy("node")
        .agg(bit_or("varying").alias("varying"))
    )
    masks = (
        np.array(generate_bit_masks(64, (max_distance + 1) // 2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    valid_masks = F.filter(
        nested_literal(masks, "array<long>"),
        lambda mask: mask.bitwiseAND(col("varying")) == mask,
    )
    node_masks = nodes.select("node", explode(valid_masks).alias("flip"))
    hub_candidate = when(bit_count("flip") <= max_distance // 2, col("node"))
    hub = F.min(hub_candidate).over(Window.partitionBy(expr("node ^ flip")))
    return node_masks.select(hub.alias("one"), col("node").alias("other")).filter(
        "one != other"
    )
