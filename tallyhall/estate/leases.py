"""Lease rent schedules, expiry summaries and sublease hierarchies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    trunc,
)

from tallyhall.estate.feeds import get_current_records
from tallyhall.functions.money import TOTAL_TYPE, sum_or_zero
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.trees import paths_from_root
from tallyhall.reporting_dates import PLANNING_HORIZON, REPORTING_DAY
from tallyhall.sources.inputs import read_input

# Each item emits a +1 delta in its first month and a -1 delta in the month after its last. `days_off`
# counts the days before its start and after its end, to prorate the first and last months.
_ITEM_CHANGES = """stack(3,
    trunc(starts, 'month'), 1, day(starts) - 1,
    trunc(ends, 'month'), 0, datediff(last_day(ends), ends),
    last_day(ends) + 1, -1, 0) as (month, step, days_off)"""
_RENT_CONDITIONS = {
    "main_rent": "parent is null",
    "sublease_rent": "parent is not null",
}


def is_active_on(day: date) -> Column:
    """Return whether a lease or lease item is active on `day`, including its start and end dates."""
    return (col("starts") <= day) & (col("ends").isNull() | (col("ends") >= day))


def build_rent_schedule(
    leases: DataFrame, items: DataFrame, horizon: date
) -> DataFrame:
    """Compute rent per cost centre and month up to `horizon`, as a twelfth of each annual amount prorated by day.

    Rather than exploding each item into months, this aggregates start and end deltas per cost centre
    and month, then takes a running sum to get the active amounts. A thirty-year lease therefore costs
    the same to process as a one-month lease.
    """
    valid_items = items.withColumn("ends", least("ends", lit(horizon))).filter(
        "annual_amount is not null and starts <= ends"
    )
    deltas = (
        lookup_join(
            valid_items,
            leases.selectExpr("id as lease", "cost_centre", "parent"),
            ["lease"],
            "inner",
        )
        .selectExpr(
            "cost_centre",
            _ITEM_CHANGES,
            *(
                f"if({condition}, annual_amount, 0) as {rent_col}"
                for rent_col, condition in _RENT_CONDITIONS.items()
            ),
        )
        .groupBy("cost_centre", "month")
        .agg(
            F.sum("step").alias("n_items"),
            *(
                expr(f"sum({rent_col} * step) as {rent_col}")
                for rent_col in _RENT_CONDITIONS
            ),
            *(
                expr(f"sum({rent_col} * days_off) as {rent_col}_off")
                for rent_col in _RENT_CONDITIONS
            ),
        )
    )
    month_window = Window.partitionBy("cost_centre").orderBy("month")
    running_totals = deltas.withColumns(
        {"next_change": lead("month").over(month_window)}
        | {
            name: F.sum(name).over(month_window)
            for name in ("n_items", *_RENT_CONDITIONS)
        }
    )
    proration_template = (
        "double({0} * days - if(month_start = month, {0}_off, 0)) / (12 * days) as {0}"
    )
    return (
        running_totals.filter("n_items > 0")
        .withColumn(
            "month_start",
            expr("explode(sequence(month, next_change - 1, interval 1 month))"),
        )
        .withColumn("days", F.day(last_day("month_start")))
        .selectExpr(
            "cost_centre",
            "month_start",
            "n_items",
            *map(proration_template.format, _RENT_CONDITIONS),
        )
    )


def trace_subleases(leases: DataFrame, day: date) -> DataFrame:
    """Resolve each lease to its main lease, and flag leases whose sublet area exceeds their own.

    `status` is 'rooted', or 'orphan' or 'cycle' if no main lease is reachable. `sublet_m2` is the area of
    the direct subleases active on `day`. `outlasts_parent` is true if a lease ends after its parent.
    """
    sublet_areas = (
        leases.filter(is_active_on(day))
        .groupBy(col("parent").alias("id"))
        .agg(F.sum("m2").alias("sublet_m2"))
    )
    nodes = leases.selectExpr("id", "parent", "id as label", "m2", "ends").join(
        sublet_areas, "id", "left"
    )
    paths = paths_from_root(nodes, n_levels=1)
    return lookup_join(
        paths, paths.selectExpr("id as parent", "ends as parent_ends"), ["parent"]
    ).selectExpr(
        "id as lease_id",
        "parent as parent_id",
        "status",
        "root as main_lease_id",
        "depth",
        f"cast(m2 as {TOTAL_TYPE}) as m2",
        f"cast(coalesce(sublet_m2, 0) as {TOTAL_TYPE}) as sublet_m2",
        "(sublet_m2 > m2) is true as is_over_let",
        "parent_ends is not null and (ends > parent_ends) is not false as outlasts_parent",
    )


def summarise_lease_expiries(
    leases: DataFrame, items: DataFrame, day: date
) -> DataFrame:
    """Aggregate the leases active on `day` by cost centre, lease type and expiry quarter (null if open-ended).

    `annual_rent` is the sum of their items that are active on `day`.
    """
    rents = (
        items.filter(is_active_on(day))
        .groupBy(col("lease").alias("id"))
        .agg(F.sum("annual_amount").alias("rent"))
    )
    is_sublease = isnotnull("parent").alias("is_sublease")
    quarter = trunc("ends", "quarter").alias("quarter_start")
    return (
        leases.filter(is_active_on(day))
        .join(rents, "id", "left")
        .groupBy("cost_centre", is_sublease, quarter)
        .agg(
            count("*").alias("n_leases"),
            sum_or_zero("m2").alias("m2"),
            sum_or_zero("rent").alias("annual_rent"),
        )
    )


def lease_expiry_schedule(
    spark: SparkSession, source: str, *, day: date = REPORTING_DAY
) -> DataFrame:
    """Report the area and rent due for renewal in each quarter, per cost centre."""
    landed_records = read_input(spark, source, "landed_records")
    return summarise_lease_expiries(
        get_current_records(landed_records, "lease"),
        get_current_records(landed_records, "lease_item"),
        day,
    )


def sublease_chains(
    spark: SparkSession, source: str, *, day: date = REPORTING_DAY
) -> DataFrame:
    """Trace every sublease to its main lease, and flag subletting that exceeds the parent's area or term."""
    return trace_subleases(
        get_current_records(read_input(spark, source, "landed_records"), "lease"), day
    )


def lease_monthly_rent(
    spark: SparkSession, source: str, *, horizon: date = PLANNING_HORIZON
) -> DataFrame:
    """Build the monthly rent schedule per cost centre from lease and sublease items."""
    landed_records = read_input(spark, source, "landed_records")
    return build_rent_schedule(
        get_current_records(landed_records, "lease"),
        get_current_records(landed_records, "lease_item"),
        horizon,
    )
