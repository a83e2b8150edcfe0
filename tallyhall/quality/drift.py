"""Schema drift detection for the JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    explode,
    expr,
    json_object_keys,
    lit,
)

from tallyhall.estate.feeds import FEEDS
from tallyhall.functions.json_text import parse_json_object
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.unions import union_all
from tallyhall.quality.scans import SOURCE_FIELD
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal

DECLARED_FIELDS = {feed: ["id", *fields] for feed, fields in FEEDS.items()} | {
    "scan_reply": [SOURCE_FIELD, "checks"]
}


def field_usage(landed_records: DataFrame) -> DataFrame:
    """Count the parseable records containing each top-level field, per feed and run, and assign a `state`.

    A declared field is 'expected', or 'absent' if no record contains it. All other fields are 'undeclared'.
    Reading with a fixed schema would hide this drift: absent fields become null and undeclared ones are dropped.
    """
    run_key = ["feed", "run_id"]
    # Add one null sentinel per record so that its count gives the total record count.
    field_names = array_union(json_object_keys("payload"), lit([None]))
    field_counts = checkpoint(
        landed_records.filter(
            col("feed").isin(*DECLARED_FIELDS)
            & parse_json_object("payload", []).isNotNull()
        )
        .select(*run_key, explode(field_names).alias("field"))
        .groupBy(*run_key, "field")
        .count()
    )
    record_counts = field_counts.filter("field is null").selectExpr(
        *run_key, "count as n_records"
    )
    fields_by_feed = nested_literal(DECLARED_FIELDS, "map<string,array<string>>")
    declared = record_counts.select(
        *run_key,
        explode(fields_by_feed[col("feed")]).alias("field"),
        lit(True).alias("is_declared"),
    )
    usage = (
        union_all([field_counts.filter("field is not null"), declared])
        .groupBy(*run_key, "field")
        .agg(
            expr("coalesce(sum(count), 0) as n_present"),
            bool_or("is_declared").alias("is_declared"),
        )
    )
    state_expr = "case when is_declared is null then 'undeclared' when n_present = 0 then 'absent' else 'expected' end"
    return lookup_join(usage, record_counts, run_key).selectExpr(
        *run_key, "field", "n_records", "n_present", f"{state_expr} as state"
    )


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the fields in each run of the JSON feeds with the declared schema."""
    return field_usage(read_input(spark, source, "landed_records"))
