"""Running aggregates in key order, without putting all rows of a key into one task.

A plain window sorts each key in a single task. Here the rows are range-partitioned into blocks of roughly
equal size using sampled bounds, as in a sample sort, so that a hot key spans many blocks. Each block is
scanned independently, and the totals of the preceding blocks are joined in from a small table.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyhall.operators.joins import files_fit_size_limit, lookup_join
from tallyhall.session import shuffle_partitions
from tallyhall.sources.literals import nested_literal

BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 65_536
_UNSAMPLED_FILE_BYTES = 256 << 20
_SAMPLES_PER_QUANTILE = 32
_QUANTILES_PER_BLOCK = 8
_MIN_BLOCK_ROWS = 2_500


class RunningAggregate(NamedTuple):
    """An aggregate of `value` and the function that combines two of its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null if there are no values."""
    return RunningAggregate(value, F.min, least)


def over_earlier_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Deduplicate `rows` and add aggregates over the preceding rows with the same key.

    `order` must uniquely identify each distinct row within a key. An empty `key` treats all rows as one group.
    """
    return _scan(rows, key, order, asc, aggregates)


def over_later_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like `over_earlier_rows`, but aggregate over the following rows."""
    return _scan(rows, key, order, desc, aggregates)


def _scan(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    if not key and [dtype for _, dtype in rows.select(*order).dtypes] == ["bigint"]:
        partitioned = cross_block_rows = distinct_in_blocks(rows, order[0])
    else:
        bounds = sample_range_bounds(rows, [*key, *order])
        partitioned = cross_block_rows = assign_blocks(
            rows.distinct(), [*key, *order], bounds
        )
        if key:
            # Only keys that contain a range bound can span blocks, so MAX_BLOCKS limits the size of both broadcasts.
            boundary_keys = broadcast(bounds.select(inline("cuts")).select(*key))
            cross_block_rows = lookup_join(
                partitioned, boundary_keys, key, "left_semi", match_nulls=True
            )

    block_key = [*key, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    block_totals = cross_block_rows.groupBy(*block_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_block_window = (
        Window.partitionBy(*key)
        .orderBy(direction("_block"))
        .rowsBetween(*preceding_frame)
    )
    prefix_totals = block_totals.select(
        *block_key,
        *(
            agg.aggregate(name).over(cross_block_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )

    in_block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*map(direction, order))
        .rowsBetween(*preceding_frame)
    )
    partial_results = partitioned.withColumns(
        {
            name: agg.aggregate(agg.value).over(in_block_window)
            for name, agg in aggregates.items()
        }
    )
    return lookup_join(
        partial_results, broadcast(prefix_totals), block_key, match_nulls=True
    ).select(
        *rows.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def distinct_in_blocks(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate `rows` and range-partition them by ascending id in a single shuffle, one partition per `_block`.

    Duplicates land in the same block and are dropped there. A hot id that spans several quantiles would
    skew its block, so only those ids are deduplicated beforehand, on the map side.
    """
    numeric_id = col(id_column).cast("double")
    quantiles = _quantiles(rows.select(numeric_id.alias("number")))
    n_blocks = max(len(quantiles) // _QUANTILES_PER_BLOCK, 1)
    hot_ids = {lower for lower, upper in pairwise(quantiles) if lower == upper}
    if hot_ids:
        is_hot = numeric_id.isin(*hot_ids).eqNullSafe(True)
        rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    bounds = nested_literal(
        quantiles[_QUANTILES_PER_BLOCK::_QUANTILES_PER_BLOCK], "array<double>"
    )
    return (
        rows.withColumn("_block", count_bounds_up_to(bounds, n_blocks, numeric_id))
        .repartitionById(n_blocks, "_block")
        .distinct()
    )


def _quantiles(numbers: DataFrame) -> list[float]:
    """Return evenly spaced quantiles of `number`: enough for one block per shuffle partition, fewer for small inputs."""
    max_blocks = min(shuffle_partitions(numbers.sparkSession), MAX_BLOCKS)
    max_quantiles = max_blocks * _QUANTILES_PER_BLOCK
    probabilities = expr(
        f"array({', '.join(f'{i / max_quantiles}D' for i in range(max_quantiles))})"
    )
    # The quantile sketches are merged in a single task, so sample large inputs first.
    n_rows = (
        0 if files_fit_size_limit(numbers, _UNSAMPLED_FILE_BYTES) else numbers.count()
    )
    sample = numbers.sample(
        min(_SAMPLES_PER_QUANTILE * max_quantiles / (n_rows + 1), 1.0), seed=0
    )
    quantiles, n_sampled = sample.select(
        percentile_approx("number", probabilities, 4 * max_quantiles), count("*")
    ).first()
    n_quantiles = (
        min(max_blocks, max(n_rows, n_sampled) // _MIN_BLOCK_ROWS + 1)
        * _QUANTILES_PER_BLOCK
    )
    return (
        [quantiles[i * max_quantiles // n_quantiles] for i in range(n_quantiles)]
        if quantiles
        else []
    )


def sample_range_bounds(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row whose sorted array `cuts` holds fewer than MAX_BLOCKS range bounds sampled from `columns`.

    Sampling is hash-based, so it is deterministic and duplicates count only once.
    """
    max_bounds = _max_range_bounds(rows)
    stride = rows.selectExpr(f"2 * count(*) div {max_bounds} + 1").scalar()
    sample = rows.filter(pmod(xxhash64(*columns), stride) == 0)
    return sample.select(
        F.slice(sort_array(collect_set(_sort_key(columns))), 1, max_bounds).alias(
            "cuts"
        )
    )


def assign_blocks(
    rows: DataFrame, columns: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """Add a `_block` column: the number of `bounds` less than or equal to the row's values of `columns`."""
    block_id = count_bounds_up_to(
        col("_cuts"), _max_range_bounds(rows), _sort_key(columns)
    )
    return (
        rows.withColumn("_cuts", bounds.scalar())
        .withColumn("_block", block_id)
        .drop("_cuts")
    )


def count_bounds_up_to(bounds: Column, max_bounds: int, value: Column) -> Column:
    """Count the sorted `bounds` (at most `max_bounds`) that are <= `value`, by binary search. Return 0 for null."""

    def advance(position: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, position + step) <= value, position + step
        ).otherwise(position)

    return F.aggregate(
        lit([1 << bit for bit in reversed(range(max_bounds.bit_length()))]),
        lit(0),
        advance,
    )


def _max_range_bounds(rows: DataFrame) -> int:
    """Return the maximum number of range bounds, which is twice the expected sample size."""
    return (
        min(
            2 * BLOCKS_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_BLOCKS
        )
        - 1
    )


def _sort_key(columns: Sequence[str]) -> Column:
    return struct(*columns) if len(columns) > 1 else col(columns[0])
