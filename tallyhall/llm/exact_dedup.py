"""Exact text deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with a run: the sorted digests of its documents, each with a count and the id to
keep. At every level, groups of `fan_in` partitions exchange and merge their runs. Each partition takes
one slice of its group's digest range, so the runs grow while the data per partition does not, and a duplicate
group contributes at most `fan_in` entries to any merge. Each level replaces one base-`fan_in` digit of the
partition id with a digit of the digest. The entries for a digest are therefore reduced along a binomial tree,
rooted at the partition given by the digest's leading digits.

Texts are read once and never shuffled. To guard against SHA-256 collisions, entries merge only when
two independent checks also match: the length of the text and its XXH64.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    floor,
    isnull,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyhall.llm.corpus import (
    document_id,
    select_documents,
    text_checksum,
    text_or_empty,
)
from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved, shuffle_partitions

MERGE_LEVELS = 3
_DEDUP_KEY = ("digest", "n_bytes", "checksum")
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", n_levels: int = MERGE_LEVELS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `checksum` for every row.

    Among identical texts, keep the one with the "smallest" or "largest" id. Null text is treated as empty,
    and null ids sort first. Duplicate rows are each counted and get the same result.
    """
    if keep not in _KEEP_AGGREGATES or n_levels < 1:
        raise ValueError(
            "Keep the 'smallest' or the 'largest' id, and merge in at least one level."
        )
    digest = unhex(sha2(text_or_empty(), 256))
    n_bytes = octet_length(text_or_empty())
    digests = docs.select(
        document_id(), digest.alias("digest"), n_bytes.alias("n_bytes"), text_checksum()
    )
    digests = saved(digests, "text-digests")
    duplicate_groups = merge_runs(digests, keep, n_levels).filter("group_size > 1")
    keep_id = when(isnull("group_size"), col("doc_id")).otherwise(col("keep_id"))
    return lookup_join(digests, duplicate_groups, _DEDUP_KEY).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "checksum",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return one full row of `docs` per distinct text, as selected by `find_exact_duplicates`."""
    return select_documents(docs, find_exact_duplicates(docs, keep).filter("kept"))


def merge_runs(digests: DataFrame, keep: str, n_levels: int) -> DataFrame:
    """Reduce rows of `doc_id`, `digest`, `n_bytes` and `checksum` to a `keep_id` and `group_size` per text."""
    min_partitions = shuffle_partitions(digests.sparkSession)
    fan_in = next(base for base in count(2) if base**n_levels >= min_partitions)
    n_partitions = fan_in**n_levels
    root_partition = shiftright(
        conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long") * n_partitions, 32
    )

    def merge_entries(entries: DataFrame) -> DataFrame:
        # Wrapping the id in a struct makes Spark use a single-pass sort aggregate and keeps null ids from being ignored.
        return entries.groupBy("holder", *_DEDUP_KEY).agg(
            _KEEP_AGGREGATES[keep]("keeper").alias("keeper"),
            F.sum("group_size").alias("group_size"),
        )

    def get_digit(number: Column, place_value: int) -> Column:
        return floor(number / place_value) % fan_in

    initial_partition = pmod(xxhash64("doc_id", "checksum"), lit(n_partitions))
    runs = merge_entries(
        digests.withColumns(
            {
                "holder": initial_partition,
                "keeper": struct("doc_id"),
                "group_size": lit(1),
            }
        )
    )
    for place_value in (fan_in**level for level in reversed(range(n_levels))):
        next_partition = (
            col("holder")
            + (
                get_digit(root_partition, place_value)
                - get_digit(col("holder"), place_value)
            )
            * place_value
        )
        repartitioned = runs.withColumn(
            "holder", next_partition.cast("int")
        ).repartitionById(n_partitions, "holder")
        runs = merge_entries(repartitioned.sortWithinPartitions("holder", *_DEDUP_KEY))
    return runs.select(*_DEDUP_KEY, col("keeper.doc_id").alias("keep_id"), "group_size")
