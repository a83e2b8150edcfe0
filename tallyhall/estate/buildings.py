"""The building register and floor area usage reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from tallyhall.estate.feeds import get_current_records
from tallyhall.estate.leases import is_active_on
from tallyhall.functions.money import zero_if_null, sum_or_zero, sum_or_null
from tallyhall.operators.joins import lookup_join
from tallyhall.reporting_dates import REPORTING_DAY
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store

CORRECTED_FIELDS = ("name", "kind")
CUSTOM_FIELDS = ("energy_class", "heating", "access")


def sum_floor_areas(areas: DataFrame) -> DataFrame:
    """Return the total `area_m2` per `building`, null if none of its area records has a size."""
    return areas.groupBy("building").agg(sum_or_null("m2").alias("area_m2"))


def summarise_buildings(
    buildings: DataFrame,
    areas: DataFrame,
    leases: DataFrame,
    lease_items: DataFrame,
    day: date,
) -> DataFrame:
    """Return each building's area, and the count and annual rent of its leases and subleases active on `day`."""
    rents = (
        lease_items.filter(is_active_on(day))
        .groupBy(col("lease").alias("id"))
        .agg(F.sum("annual_amount").alias("rent"))
    )
    lease_totals = (
        leases.filter(is_active_on(day))
        .join(rents, "id", "left")
        .groupBy("building")
        .agg(
            expr("count_if(parent is null) as n_main_leases"),
            expr("count(parent) as n_subleases"),
            expr("sum(rent) filter (where parent is null) as annual_cost"),
            expr("sum(rent) filter (where parent is not null) as sublease_income"),
        )
    )
    return (
        buildings.selectExpr("id as building", "name", "kind", "address.postcode")
        .join(sum_floor_areas(areas), "building", "left")
        .join(lease_totals, "building", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("area_m2", "annual_cost", "sublease_income")
            }
        )
        .fillna(0, ["n_main_leases", "n_subleases"])
        .withColumnRenamed("building", "building_id")
    )


def summarise_rent_and_area(
    buildings: DataFrame,
    areas: DataFrame,
    leases: DataFrame,
    lease_items: DataFrame,
    day: date,
) -> DataFrame:
    """Return each building's area by usage and main and sublease rent on `day` by article, in total and per square metre."""
    active_leases = leases.filter(is_active_on(day)).selectExpr(
        "id as lease",
        "building",
        "if(parent is null, 'main_rent', 'sublease_rent') as measure",
    )
    rents = lookup_join(
        lease_items.filter(is_active_on(day)), active_leases, ["lease"], "inner"
    )
    totals = checkpoint(
        areas.selectExpr(
            "building", "'area' as measure", "usage as category", "m2 as value"
        )
        .union(rents.select("building", "measure", "article", "annual_amount"))
        .groupBy(col("building").alias("building_id"), "measure", "category")
        .agg(count("*").alias("n_records"), sum_or_zero("value").alias("total"))
    )
    area_totals = (
        totals.filter("measure = 'area'")
        .groupBy("building_id")
        .agg(F.sum("total").alias("area_m2"))
    )
    building_areas = buildings.selectExpr("id as building_id").join(
        area_totals, "building_id", "left"
    )
    per_m2 = "try_divide(double(total), double(area_m2)) as per_m2"
    return lookup_join(totals, building_areas, ["building_id"], "inner").selectExpr(
        *totals.columns, per_m2
    )


def allocate_area(
    buildings: DataFrame, areas: DataFrame, staff: DataFrame
) -> DataFrame:
    """Allocate each building's area to its occupying units per period, in proportion to full-time equivalents."""
    unit_fte = (
        staff.filter("unit is not null and period is not null and fte > 0")
        .groupBy("building", "period", "unit")
        .agg(sum_or_null("fte").alias("fte"))
    )
    building_areas = buildings.selectExpr("id as building").join(
        sum_floor_areas(areas), "building", "left"
    )
    occupancy = unit_fte.groupBy("building", "period").agg(
        F.sum("fte").alias("all_fte")
    )
    return (
        lookup_join(
            unit_fte,
            lookup_join(occupancy, building_areas, ["building"], "inner"),
            ["building", "period"],
            "inner",
        )
        .selectExpr(
            "building as building_id",
            "period as period_name",
            "unit",
            "fte",
            "area_m2",
            "double(area_m2) / double(all_fte) as m2_per_fte",
        )
        .withColumn("allocated_m2", col("m2_per_fte") * col("fte"))
    )


def apply_building_corrections(
    buildings: DataFrame,
    corrections: DataFrame,
    custom_records: DataFrame,
    custom_fields: Sequence[str] = CUSTOM_FIELDS,
) -> DataFrame:
    """Apply the latest corrections to each building and add a column for each user-defined field."""
    latest_corrections = _pivot_latest_fields(
        corrections.filter("value is not null"), CORRECTED_FIELDS, "made", "record_id"
    )
    return (
        buildings.selectExpr(
            "id as building", f"struct({', '.join(CORRECTED_FIELDS)}) as own"
        )
        .join(latest_corrections, "building", "left")
        .join(
            _pivot_latest_fields(custom_records, custom_fields, "record_id"),
            "building",
            "left",
        )
        .select(
            col("building").alias("building_id"),
            *(coalesce(name, f"own.{name}").alias(name) for name in CORRECTED_FIELDS),
            coalesce(*CORRECTED_FIELDS).isNotNull().alias("is_corrected"),
            *custom_fields,
        )
    )


def _pivot_latest_fields(
    records: DataFrame, fields: Sequence[str], *order_by: str
) -> DataFrame:
    """Pivot `fields` into columns per building, taking each field's latest value according to `order_by`."""
    record = struct(*order_by, "value")
    return records.groupBy("building").agg(
        *(
            F.max(when(col("field") == name, record))["value"].alias(name)
            for name in fields
        )
    )


def building_area_per_fte(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each building's floor area to its occupying units per month, by full-time equivalents."""
    landed_records = read_input(spark, source, "landed_records")
    return allocate_area(
        *(
            get_current_records(landed_records, feed)
            for feed in ("building", "area", "staff")
        )
    )


def building_rent_area_breakdown(
    spark: SparkSession, source: str, *, day: date = REPORTING_DAY
) -> DataFrame:
    """Report each building's rent per article and area per usage, in total and per square metre."""
    landed_records = read_input(spark, source, "landed_records")
    return summarise_rent_and_area(
        *(
            get_current_records(landed_records, feed)
            for feed in ("building", "area", "lease", "lease_item")
        ),
        day,
    )


def building_attributes_wide(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the building register with manual corrections applied and user-defined fields as columns."""
    landed_records = read_input(spark, source, "landed_records")
    feed_dfs = (
        get_current_records(landed_records, feed)
        for feed in ("building", "correction", "custom_field")
    )
    return store(
        apply_building_corrections(*feed_dfs), target, "marts/building_attributes"
    )
