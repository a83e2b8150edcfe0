"""Reduce a DataFrame to one row per key.

These operators use aggregates rather than windows, so partial aggregation reduces the data before
the shuffle and a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, percentile_approx, struct

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by `order`. Nulls sort first and are grouped like any other value."""
    return _one_per_key(df, key, order, max_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Nulls sort first and are grouped like any other value."""
    return _one_per_key(df, key, order, min_by)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key else f"_row.`{name}`" for name in df.columns)
    )


def duration_quantiles(
    df: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Compute the exact row count, the maximum of `seconds` and its approximate p50, p95 and p99 per key.

    Each quantile is an observed value, with a rank error of at most 1/10,000 of the row count.
    """
    summary = df.groupBy(*key).agg(
        count("*").alias(count_column),
        F.max("seconds").alias("max_seconds"),
        percentile_approx(
            "seconds", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    return summary.withColumns(quantile_columns).drop("quantiles")
