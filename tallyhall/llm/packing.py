"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces that fill a whole sequence need no packing and are never shuffled. The rest are hash
partitioned into shards of bounded size, so each shard has the corpus's length distribution and packs about as
tightly as the full corpus would. Within a shard, pieces are processed longest first, and each is assigned to
the open sequence with the smallest remaining capacity that fits it.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, tee
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhall.llm.corpus import document_id, text_or_empty
from tallyhall.llm.tasks import map_rows
from tallyhall.llm.tokens import broadcast_encoder
from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved, shuffle_partitions

SHARD_PIECES = 16_384
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._with_room[remaining].append(sequence)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return it with its remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._n_leaves
        sequence = self._with_room[remaining].pop()
        self._update(remaining)
        return sequence, remaining

    def _update(self, remaining: int) -> None:
        tree = self._most_room
        node = self._n_leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and tree[node] != max_remaining:
            tree[node] = max_remaining
            max_remaining = max(max_remaining, tree[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the sequence number and offset for each length (1 to `capacity`), in O(log capacity) time per item."""
    sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in lengths:
        sequence, remaining = sequences.take_tightest(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence + 1)
        if remaining > length:
            sequences.add(sequence, remaining - length)
        yield sequence, capacity - remaining


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack it into sequences of at most `capacity` tokens.

    A longer document is split into a first piece holding the remainder, followed by full pieces. Returns one row
    per piece with `doc_id`, `piece` (zero-based), `start` in the document, `length`, `ids` (little-endian uint32),
    `sequence_id` and `offset` in the sequence.

    An empty or null text produces a one-token piece. Duplicate rows and rows with a null id are all packed. Pieces
    of equal length are ordered by `doc_id`, nulls first. Sequence ids are unique but not consecutive, and they
    depend on the input's partitioning and row order.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError(
            "A sequence holds at least one token, and a shard at least one piece."
        )
    encoder = broadcast_encoder(docs.sparkSession, vocabulary_path, end_id)

    def split_documents(documents: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in encoder.get().encode(documents):
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, piece, start, end - start, ids[start:end].astype(
                    "<u4"
                ).tobytes()

    def pack_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, sorted_rows in groupby(rows, itemgetter(-1)):
            length_rows, piece_rows = tee(sorted_rows)
            for (*piece, _), (sequence, offset) in zip(
                piece_rows, pack_best_fit(map(itemgetter(3), length_rows), capacity)
            ):
                yield *piece, 2 * ((shard << 32) + sequence), offset

    raw_pieces = map_rows(
        docs.select(document_id(), text_or_empty().cast("binary")),
        split_documents,
        _PIECE_SCHEMA,
    )
    pieces = saved(
        raw_pieces.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    sharded = _partition_pieces(
        pieces.filter(col("length") < capacity), shard_pieces
    ).select(*raw_pieces.columns, "shard")
    # Sequences packed within shards get even ids and full pieces get odd ids, so they never collide.
    full_pieces = pieces.filter(col("length") == capacity).selectExpr(
        *raw_pieces.columns, "2 * row + 1", "0L"
    )
    return map_rows(
        sharded, pack_shards, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    ).union(full_pieces)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the token `ids` for each `sequence_id` and collect the `offsets` at which attention resets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _partition_pieces(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Hash partition pieces into shards by `doc_id`, sorted longest first. Skewed ids are salted with `row`."""
    n_shards = pieces.count() // shard_pieces + 1
    skewed_ids = (
        pieces.groupBy("doc_id").count().filter(col("count") ** 2 > shard_pieces)
    )
    with_counts = lookup_join(
        pieces, saved(skewed_ids, "repeated-ids"), ["doc_id"], match_nulls=True
    )
    shard = expr(
        f"int(pmod(xxhash64(doc_id, if(count is null, null, row)), {n_shards}))"
    )
    n_partitions = min(n_shards, shuffle_partitions(pieces.sparkSession))
    partitioned = with_counts.withColumn("shard", shard).repartitionById(
        n_partitions, "shard"
    )
    return partitioned.sortWithinPartitions("shard", desc("length"), "doc_id", "ids")
