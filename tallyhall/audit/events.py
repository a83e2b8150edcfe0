"""Deduplicate, validate and parse audit events. The same event may be ingested again in a later load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, trim

from tallyhall.functions.json_text import whole_number, parse_json_object
from tallyhall.operators.keyed import first_per_key

APPS = ("invoicing", "planning")
FAILED_LOGIN = "login_failed"


def normalise_user_name(column_name: str = "user_name") -> Column:
    """Trim and lowercase a user name, since whitespace and case differ between applications."""
    return lower(trim(column_name))


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return the events that have a timestamp and a user, with `user_name` normalised."""
    return events.filter(
        "occurred_at is not null and trim(user_name) != ''"
    ).withColumn("user_name", normalise_user_name())


def deduplicate_and_validate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per event and add a validation failure `reason`, null for valid events."""
    reason_sql = """case
        when occurred_at is null then 'no_time'
        when occurred_at > loaded_at then 'after_its_load'
        when event_type is null then 'no_type'
        when coalesce(trim(user_name), '') = '' then 'no_user' end"""
    return first_per_key(events, ["event_id"], ["loaded_at"]).withColumn(
        "reason", expr(reason_sql)
    )


def parse_events(events: DataFrame) -> DataFrame:
    """Normalise user names and flatten the `details` JSON into columns. Unparseable values become null."""
    return events.withColumn(
        "details", parse_json_object("details", ["ip", "client", "rows"])
    ).select(
        "event_id",
        "app",
        "occurred_at",
        normalise_user_name().alias("user_name"),
        "event_type",
        "object_ref",
        "details.ip",
        "details.client",
        whole_number(col("details.rows")).alias("n_exported"),
        "loaded_at",
    )
