"""Find warehouse objects that are candidates for removal. These jobs only report them and never drop anything."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lower,
    regexp_extract,
    substring,
    to_json,
)

from tallyhall.monitoring.logs import CODE_FENCE
from tallyhall.operators.keyed import last_per_key
from tallyhall.reporting_dates import CHECK_DAY
from tallyhall.session import checkpoint, new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store
from tallyhall.sources.text_files import Export, publish_text

REPORTED_PRODUCTS = ("account_model", "property")
REMOVAL_SUFFIX_PATTERN = r"_drp_[0-9]{4}(0[1-9]|1[0-2])\z"
# A JSON-escaped newline.
_LINE_END = r"\n"
_METADATA_COLUMNS = ("kind", "size_bytes", "last_read_at")


def filter_by_listing(objects: DataFrame, listing: str) -> DataFrame:
    """Return the 'catalog' or 'manifest' entries, adding the lowercased full name as `object_name`."""
    return objects.filter(col("listing") == listing).withColumn(
        "object_name", lower("full_name")
    )


def get_latest_entries(
    entries: DataFrame, key_columns: Sequence[str], *columns: str
) -> DataFrame:
    """Return `columns` from the latest entry per key, since a name may be listed more than once."""
    return last_per_key(
        entries.select(*key_columns, *columns, "entry_id"), key_columns, ["entry_id"]
    ).drop("entry_id")


def find_undeclared_objects(objects: DataFrame, products: Sequence[str]) -> DataFrame:
    """Return the catalog objects of `products` that are not declared in any product's manifest."""
    catalog_entries = filter_by_listing(objects, "catalog").filter(
        col("data_product").isin(*products)
    )
    declared_names = (
        filter_by_listing(objects, "manifest").select("object_name").distinct()
    )
    latest_entries = get_latest_entries(
        catalog_entries, ["data_product", "object_name"], *_METADATA_COLUMNS
    )
    return latest_entries.join(declared_names, "object_name", "left_anti").select(
        *latest_entries.columns
    )


def find_objects_due_for_removal(objects: DataFrame, run_date: date) -> DataFrame:
    """Return the objects with a `_drp_yyyyMM` suffix for the month of `run_date` or earlier."""
    drop_month = concat_ws(
        "-", substring("object_name", -6, 4), substring("object_name", -2, 2)
    )
    due_objects = (
        filter_by_listing(objects, "catalog")
        .filter(col("object_name").rlike(REMOVAL_SUFFIX_PATTERN))
        .withColumn("drop_month", drop_month)
        .filter(col("drop_month") <= f"{run_date:%Y-%m}")
    )
    return get_latest_entries(
        due_objects, ["object_name"], "drop_month", "data_product", *_METADATA_COLUMNS
    )


def publish_fenced_listing(listing: DataFrame, target: str) -> Export:
    """Publish a JSON document whose `dump` field lists the sorted object names, one per line, in a code fence.

    Like the CSV exports, the document is written in parts, so no single task collects all the names.
    """
    escaped_name = regexp_extract(to_json(array("object_name")), r'(?s)\["(.*)"]', 1)
    names = checkpoint(
        listing.orderBy("object_name").select(escaped_name.alias("name"))
    )
    prefix = f'{{"dump": "{CODE_FENCE}{_LINE_END}'
    suffix = f'{CODE_FENCE}"}}'
    return publish_text(
        names, target, ["dump"], _LINE_END, prefix.encode(), suffix.encode()
    )


def unused_objects_report(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    products: Sequence[str] = REPORTED_PRODUCTS,
) -> DataFrame:
    """Report the tables and views no longer declared in code, partitioned by data product."""
    unused_objects = find_undeclared_objects(
        read_input(spark, source, "db_objects"), products
    )
    return store(unused_objects, target, "reports/unused_objects", col("data_product"))


def waste_dry_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = CHECK_DAY,
) -> DataFrame:
    """List the objects that have reached their scheduled removal month, and write the listing as JSON."""
    due_objects = checkpoint(
        find_objects_due_for_removal(read_input(spark, source, "db_objects"), run_date)
    )
    publish_fenced_listing(
        due_objects, f"{target or new_scratch_path(spark, 'waste')}/reports/waste"
    )
    return due_objects
