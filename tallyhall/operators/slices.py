"""Deduplicate, group and distribute rows for a partitioned write in a single shuffle.

A plain `distinct` hash-partitions rows by all columns, so every subsequent grouping and write has to shuffle
them again. Slices of a table's partitions co-locate duplicates just as well, and those steps can reuse them.
"""

from collections.abc import Callable, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, get, lag, lit, pmod, xxhash64

from tallyhall.session import shuffle_partitions
from tallyhall.sources.literals import nested_literal

SLICE = "_slice"
# Each slice's task deduplicates, groups and sorts for the write, so it gets a third of a shuffle partition.
SLICES_PER_PARTITION = 3
# Smaller slices would produce small files; larger ones would cause long tasks when there are few shuffle partitions.
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 500_000
_BUCKETS_PER_SLICE = 4


def distinct_in_slices(
    df: DataFrame,
    label: Column,
    key: Sequence[Column | str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate `df` and apply `transform`, with one `label` per task. Nulls are treated like any other value.

    `label` must have low cardinality, like a partition column. The rows are counted first, and large labels are split
    into slices by the hash of `key`. `transform` must process each key independently; a grouping that includes the
    SLICE column needs no shuffle. Hot keys fall back to a plain `distinct`, which reduces and redistributes their rows.
    """
    n_target_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    label_string = concat_ws("", label)
    key_hash = xxhash64(*key)
    bucket = pmod(key_hash, lit(_BUCKETS_PER_SLICE * n_target_slices))
    label_sizes, bucket_sizes = _count_by_label_and_bucket(df, label_string, bucket)
    target_size = max(sum(label_sizes.values()) // n_target_slices, MIN_SLICE_ROWS)

    slice_ids = count()
    rows_per_slice = min(target_size, MAX_SLICE_ROWS)
    slices_by_label = {
        name: list(islice(slice_ids, size // rows_per_slice + 1))
        for name, size in label_sizes.items()
    }
    label_slice_ids = nested_literal(slices_by_label, "map<string,array<int>>")[
        label_string
    ]
    sliced = df.withColumn(
        SLICE, get(label_slice_ids, pmod(key_hash, F.size(label_slice_ids)).cast("int"))
    )

    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > target_size
    ]
    non_skewed = (
        sliced.filter(~bucket.isin(skewed_buckets)) if skewed_buckets else sliced
    )
    result = transform(
        _deduplicate_by_sort(
            non_skewed.repartitionById(
                sum(map(len, slices_by_label.values())) or 1, SLICE
            )
        )
    )
    if skewed_buckets:
        result = result.union(
            transform(sliced.filter(bucket.isin(skewed_buckets)).distinct())
        )
    return result.drop(SLICE)


def _count_by_label_and_bucket(
    df: DataFrame, label: Column, bucket: Column
) -> tuple[dict[str, int], dict[int, int]]:
    """Count rows per label and per bucket in a single pass. Neither column may be null."""
    grouping_keys = df.select(label.alias("label"), bucket.alias("bucket"))
    counts = (
        grouping_keys.groupingSets([["label"], ["bucket"]], "label", "bucket")
        .count()
        .collect()
    )
    return (
        {name: size for name, _, size in counts if name is not None},
        {bucket_id: size for _, bucket_id, size in counts if bucket_id is not None},
    )


def _deduplicate_by_sort(df: DataFrame) -> DataFrame:
    """Deduplicate `df` with one sort. Without a shuffle in between, `distinct` would hold the rows in two hash tables."""
    window = Window.partitionBy(*df.columns).orderBy(lit(0))
    is_duplicate = lag(lit(True), default=False).over(window)
    return (
        df.withColumn("_is_repeat", is_duplicate)
        .filter("not _is_repeat")
        .drop("_is_repeat")
    )
