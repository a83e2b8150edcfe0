"""Ledger monitoring: daily volumes, column profiles and the most frequent codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    sqrt,
    to_date,
    weekday,
    when,
)

from tallyhall.ledger.lines import deduplicate_lines
from tallyhall.sources.inputs import read_input

PROFILED_COLUMNS = (
    "voucher_id",
    "account",
    "cost_centre",
    "product",
    "task",
    "supplier_id",
    "customer_id",
    "description",
)
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def compute_daily_volumes(
    lines: DataFrame, weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Count lines per ledger and day, and flag anomalies against the same weekday in the preceding `weeks`.

    Gaps between posting days are filled with zero counts.
    """
    counts = (
        deduplicate_lines(lines, "ledger", to_date("posted_at").alias("day"))
        .groupBy("ledger", "day")
        .agg(F.count("*").alias("n_posted"))
    )
    next_day = lead("day").over(Window.partitionBy("ledger").orderBy("day"))
    date_range = sequence("day", coalesce(date_sub(next_day, 1), "day"))
    filled_counts = (
        counts.withColumn("days", date_range)
        .withColumn("posting_day", explode("days"))
        .selectExpr(
            "ledger", "posting_day", "if(posting_day = day, n_posted, 0) as n_lines"
        )
    )

    baseline = (
        Window.partitionBy("ledger", weekday("posting_day"))
        .orderBy("posting_day")
        .rowsBetween(-weeks, -1)
    )
    has_full_baseline = F.count("*").over(baseline) == weeks
    # Use exact integer arithmetic so rounding cannot misclassify a day that lies exactly on the threshold.
    count = col("n_lines").cast("decimal(13,0)")
    baseline_sum = when(has_full_baseline, F.sum(count).over(baseline))
    scaled_variance = (
        weeks * F.sum(count * count).over(baseline) - baseline_sum * baseline_sum
    )
    scaled_diff = weeks * count - baseline_sum
    return filled_counts.withColumns(
        {
            "expected": baseline_sum.cast("double") / weeks,
            "spread": sqrt(scaled_variance.cast("double") / (weeks * (weeks - 1))),
            "is_anomaly": has_full_baseline
            & (
                scaled_diff * scaled_diff * (weeks - 1)
                > scaled_variance * (weeks * z_threshold**2)
            ),
        }
    )


def profile_columns(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per key and column."""
    # Hash the values first because the sketch ignores empty strings.
    profile_exprs = [f"""struct(
            count(*) as n_rows,
            count(*) - count({name}) as n_null,
            hll_sketch_estimate(hll_sketch_agg(nvl2({name}, xxhash64({name}), null), {_HLL_LG_CONFIG_K})) as n_distinct
        ) as {name}""" for name in columns]
    return (
        df.groupBy(*key)
        .agg(*map(expr, profile_exprs))
        .unpivot(list(key), list(columns), "column_name", "profile")
        .select(*key, "column_name", "profile.*")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return combinations of `columns` with a frequency of at least 1 / `one_in`, ignoring those containing nulls.

    The counts are exact. There are far fewer code combinations than rows, so partial aggregation shrinks the
    shuffle as well as a sketch would, and the counts are merged in parallel rather than in a single task.
    """
    counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
    )
    n_total = counts.select(F.sum("n_rows")).scalar()
    return counts.withColumn("n_total", n_total).filter(
        col("n_rows") * one_in >= col("n_total")
    )


def ledger_volume_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag days whose posting count is an outlier against the recent baseline for the same weekday."""
    return compute_daily_volumes(read_input(spark, source, "ledger_lines"))


def ledger_profile_approx(spark: SparkSession, source: str) -> DataFrame:
    """Profile the ledger's columns per period, in one pass, with null counts and approximate distinct counts."""
    return profile_columns(
        read_input(spark, source, "ledger_lines"),
        ["ledger", "period_name"],
        PROFILED_COLUMNS,
    )


def frequent_postings_approx(
    spark: SparkSession, source: str, *, one_in: int = 2000
) -> DataFrame:
    """Find the most frequent cost centre and account pairs in the ledger."""
    return find_frequent_values(
        read_input(spark, source, "ledger_lines"), ["cost_centre", "account"], one_in
    )
