"""Full-time equivalents (FTE) by organisation unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, concat, count, last_day, lit

from tallyhall.estate.feeds import get_current_records
from tallyhall.functions.money import zero_if_null, sum_or_zero
from tallyhall.functions.times import is_month
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.keyed import first_per_key
from tallyhall.operators.trees import subtree_totals
from tallyhall.reporting_dates import REPORTING_MONTH
from tallyhall.sources.inputs import read_input
from tallyhall.structures.extracts import extract_dates_subquery, get_latest_extract


def compute_monthly_staffing(staff: DataFrame, extracts: DataFrame) -> DataFrame:
    """Aggregate staff per month and unit, joining unit attributes from the latest extract as of month end."""
    month_end = last_day(concat("period_name", lit("-01")).try_cast("date"))
    monthly_totals = (
        staff.filter(is_month("period") & col("unit").isNotNull())
        .groupBy(col("period").alias("period_name"), "unit")
        .agg(count("*").alias("n_records"), sum_or_zero("fte").alias("fte"))
        .withColumn("calendar", extract_dates_subquery(extracts))
        .withColumn(
            "extract_date",
            array_max(
                F.filter("calendar", lambda extract_date: extract_date <= month_end)
            ),
        )
        .drop("calendar")
    )
    units = extracts.filter("value_set = 'org_unit'").selectExpr(
        "extract_date",
        "code as unit",
        "member_id",
        "description as unit_name",
        "parent_id",
    )
    join_keys = ["extract_date", "unit"]
    return lookup_join(
        monthly_totals, first_per_key(units, join_keys, ["member_id"]), join_keys
    ).drop("extract_date")


def roll_up_fte(staff: DataFrame, extracts: DataFrame, period: str) -> DataFrame:
    """Compute the direct and subtree FTE in `period` for each unit in the latest extract.

    If several units share a code, its staff are assigned to the unit with the lowest member ID.
    """
    units = (
        get_latest_extract(extracts)
        .filter("value_set = 'org_unit'")
        .select("member_id", "code", "parent_id")
    )
    fte_by_code = (
        staff.filter(col("period") == period)
        .groupBy(col("unit").alias("code"))
        .agg(F.sum("fte").alias("fte"))
    )
    member_by_code = units.groupBy("code").agg(F.min("member_id").alias("member_id"))
    nodes = (
        units.distinct()
        .join(
            member_by_code.join(fte_by_code, "code").drop("code"), "member_id", "left"
        )
        .withColumn("amount", zero_if_null("fte"))
        .selectExpr("member_id as id", "parent_id as parent", "code", "amount")
    )
    return subtree_totals(nodes).selectExpr(
        "id as member_id",
        "code",
        "amount as own_fte",
        "n_nodes as n_units",
        "total as total_fte",
    )


def org_fte_rollup(
    spark: SparkSession, source: str, *, period: str = REPORTING_MONTH
) -> DataFrame:
    """Roll up FTE for every organisation unit, at any hierarchy depth."""
    staff = get_current_records(read_input(spark, source, "landed_records"), "staff")
    return roll_up_fte(staff, read_input(spark, source, "structure_extracts"), period)
