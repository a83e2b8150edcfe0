"""Compare consecutive full loads of a plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, row_number, struct, when

from tallyhall.functions.money import TOTAL_TYPE, sum_or_zero
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.keyed import last_per_key
from tallyhall.planning.cells import CELL_KEY, plan_cells
from tallyhall.sources.inputs import read_input
from tallyhall.sources.raw_zone import feed_rows

RUN_KEY = ["feed", "run_id"]


def run_sequence(plan_lines: DataFrame) -> DataFrame:
    """Return each feed's runs with `n_rows`, a chronological `run_no` and the previous and next run IDs."""
    runs = plan_lines.groupBy(*RUN_KEY).agg(
        F.max("landed_at").alias("landed_at"), count("*").alias("n_rows")
    )
    feed_window = Window.partitionBy("feed").orderBy("landed_at", "run_id")
    return runs.select(
        *RUN_KEY,
        "n_rows",
        row_number().over(feed_window).alias("run_no"),
        lag("run_id").over(feed_window).alias("previous_run_id"),
        lead("run_id").over(feed_window).alias("next_run_id"),
    )


def run_differences(plan_lines: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged cells per run. Values are compared as raw strings."""
    runs = run_sequence(plan_lines)
    values = plan_lines.select(
        "row_id", *RUN_KEY, *CELL_KEY, struct("amount", "remark").alias("value")
    )
    cells = lookup_join(
        last_per_key(values, [*reversed(CELL_KEY), *RUN_KEY], ["row_id"]),
        runs.select(*RUN_KEY, "run_no"),
        RUN_KEY,
    )

    # After deduplication a cell has at most one row per run, so window partitions stay small even with skewed input.
    cell_window = Window.partitionBy(*reversed(CELL_KEY), "feed").orderBy("run_no")
    in_previous_run = lag("run_no").over(cell_window) == col("run_no") - 1
    counts = (
        cells.withColumn(
            "is_same",
            when(in_previous_run, lag("value").over(cell_window) == col("value")),
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_cells"),
            expr("count_if(is_same is null) as n_added"),
            expr("count_if(not is_same) as n_changed"),
            expr("count_if(is_same) as n_same"),
        )
    )
    n_previous_cells = lag("n_cells", 1, 0).over(
        Window.partitionBy("feed").orderBy("run_no")
    )
    return (
        runs.join(counts, RUN_KEY)
        .withColumn("n_removed", n_previous_cells - col("n_changed") - col("n_same"))
        .select(
            *RUN_KEY,
            "previous_run_id",
            "n_rows",
            "n_added",
            "n_removed",
            "n_changed",
            "n_same",
        )
    )


def revised_totals(plan_lines: DataFrame) -> DataFrame:
    """Return the totals per cost centre and account that changed between consecutive runs of a single feed."""
    runs = run_sequence(plan_lines).select(*RUN_KEY, "previous_run_id", "next_run_id")
    # Emit each cell twice: as the new amount for its own run and as the old amount for the next run.
    stack_expr = """stack(2,
        previous_run_id, run_id, null, amount,
        run_id, next_run_id, amount, null) as (old_run, new_run, old_amount, new_amount)"""
    return (
        lookup_join(plan_cells(plan_lines), runs, RUN_KEY)
        .selectExpr("cost_centre", "account", stack_expr)
        .dropna(subset=["old_run", "new_run"])
        .groupBy(
            col("new_run").alias("run_id"),
            "cost_centre",
            "account",
            col("old_run").alias("previous_run_id"),
        )
        .agg(
            sum_or_zero("old_amount").alias("old_total"),
            sum_or_zero("new_amount").alias("new_total"),
        )
        .withColumn("revision", expr("new_total - old_total").cast(TOTAL_TYPE))
        .filter("revision != 0")
    )


def raw_run_diff(spark: SparkSession, source: str) -> DataFrame:
    """Compare each full load with the previous one to detect incomplete or unexpectedly large loads."""
    return run_differences(read_input(spark, source, "plan_lines"))


def forecast_revisions(
    spark: SparkSession, source: str, *, feed: str = "forecast"
) -> DataFrame:
    """Return the forecast changes per cost centre and account between consecutive loads."""
    return revised_totals(feed_rows(read_input(spark, source, "plan_lines"), feed))
