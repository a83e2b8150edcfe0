"""Validation of responses from the quality scan that runs after a delegated authorities update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhall.functions.json_text import parse_json_object
from tallyhall.sources.inputs import read_input
from tallyhall.sources.raw_zone import feed_rows

# The response field that identifies the scanned data source, and its expected value for delegated authorities.
SOURCE_FIELD = "defaultDataSource"
AUTHORITIES_SOURCE = "fullmakter"


def classify_replies(responses_df: DataFrame, expected_source: str) -> DataFrame:
    """Set each response's `outcome`: 'ok' if its source matches, else 'different', 'missing' or 'unreadable'."""
    actual_source = col("reply")[SOURCE_FIELD]
    outcome = (
        when(col("reply").isNull(), "unreadable")
        .when(actual_source.isNull(), "missing")
        .when(actual_source == expected_source, "ok")
        .otherwise("different")
    )
    return (
        responses_df.withColumn("reply", parse_json_object("payload", [SOURCE_FIELD]))
        .select(
            "record_id",
            "run_id",
            "landed_at",
            actual_source.alias("data_source"),
            outcome.alias("outcome"),
        )
        .withColumn("succeeded", col("outcome") == "ok")
    )


def authority_scan_check(
    spark: SparkSession, source: str, *, expected_source: str = AUTHORITIES_SOURCE
) -> DataFrame:
    """Validate each delegated authorities scan response and report whether the update succeeded."""
    return classify_replies(
        feed_rows(read_input(spark, source, "landed_records"), "scan_reply"),
        expected_source,
    )
