"""Validate and convert the planning tool's raw text rows into typed plan cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from tallyhall.functions.money import AMOUNT_TYPE, sum_or_zero
from tallyhall.functions.times import is_month
from tallyhall.operators.keyed import last_per_key
from tallyhall.sources.inputs import SEGMENTS

CELL_KEY = ("period_name", *SEGMENTS)
AMOUNT_PATTERN = r"\A *-?[0-9]{1,16}(\.[0-9]{1,2})? *\z"


def rejection_reason() -> Column:
    """Return the reason a plan row fails validation, or null for a valid row."""
    return (
        when(col("period_name").isNull(), "missing_period")
        .when(~is_month("period_name"), "bad_period")
        .when(col("amount").isNull(), "missing_amount")
        .when(~col("amount").rlike(AMOUNT_PATTERN), "bad_amount")
    )


def rejected_rows(plan_rows: DataFrame) -> DataFrame:
    """Return the invalid plan rows with an added `reason` column."""
    return plan_rows.withColumn("reason", rejection_reason()).filter(
        "reason is not null"
    )


def plan_cells(plan_rows: DataFrame) -> DataFrame:
    """Return the latest valid row per feed, run, period and account string, with its amount cast to a number."""
    valid_rows = plan_rows.filter(rejection_reason().isNull()).selectExpr(
        "row_id",
        "feed",
        "run_id",
        *CELL_KEY,
        f"try_cast(amount as {AMOUNT_TYPE}) as amount",
    )
    return last_per_key(valid_rows, [*reversed(CELL_KEY), "feed", "run_id"], ["row_id"])


def reconcile_run_counts(plan_rows: DataFrame) -> DataFrame:
    """Count the rows read, rejected as invalid, superseded within their cell and kept, per feed and run."""
    valid_row_id = when(rejection_reason().isNull(), col("row_id"))
    cells = plan_rows.groupBy("feed", "run_id", *CELL_KEY).agg(
        F.max("landed_at").alias("landed_at"),
        count("*").alias("n_read"),
        count(valid_row_id).alias("n_valid"),
        max_by(col("amount").try_cast(AMOUNT_TYPE), valid_row_id).alias("amount"),
    )
    return cells.groupBy("feed", "run_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("n_read").alias("n_read"),
        expr("sum(n_read - n_valid) as n_rejected"),
        expr("sum(n_valid) - count(amount) as n_superseded"),
        count("amount").alias("n_kept"),
        sum_or_zero("amount").alias("kept_amount"),
    )
