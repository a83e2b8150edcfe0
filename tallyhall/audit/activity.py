"""User activity per application: active user counts, sessions and failed-login bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    to_date,
    unix_date,
    when,
    window,
)

from tallyhall.audit.events import FAILED_LOGIN, filter_user_events
from tallyhall.functions.times import minute_interval
from tallyhall.operators.joins import lookup_join
from tallyhall.sources.inputs import read_input

USER_KEY_COLUMNS = ["app", "user_name"]
TRAILING_DAYS = 30
SESSION_GAP_MINUTES = 30
BURST_MINUTES = 10
BURST_FAILURES = 5
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct users per application, for each day with activity.

    Events are scanned once to build daily HyperLogLog sketches, which are merged for the trailing count.
    """
    daily_sketches = (
        filter_user_events(events)
        .filter(~col("event_type").eqNullSafe(FAILED_LOGIN))
        .groupBy("app", to_date("occurred_at").alias("activity_day"))
        .agg(hll_sketch_agg("user_name", _HLL_LG_CONFIG_K).alias("users"))
    )
    trailing_window = (
        Window.partitionBy("app")
        .orderBy(unix_date("activity_day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_sketches.select(
        "app",
        "activity_day",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate(hll_union_agg("users").over(trailing_window)).alias(
            "users_30d"
        ),
    )


def sessionise_events(events: DataFrame) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity gaps longer than 30 minutes.

    Events in the same 30-minute bucket always share a session, so gaps are only checked between buckets.
    This limits skew: even a busy service account adds at most one row per bucket to its window partition.
    """
    bucketed_events = events.withColumn(
        "slot", window("occurred_at", f"{SESSION_GAP_MINUTES} minutes")["start"]
    )
    buckets = bucketed_events.groupBy(*USER_KEY_COLUMNS, "slot").agg(
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at")
    )
    user_window = Window.partitionBy(*USER_KEY_COLUMNS).orderBy("slot")
    gap = col("first_at") - lag("last_at").over(user_window)
    new_session_start = when(
        gap.isNull() | (gap > minute_interval(SESSION_GAP_MINUTES)), col("first_at")
    )
    session_starts = buckets.select(
        *USER_KEY_COLUMNS,
        "slot",
        F.max(new_session_start).over(user_window).alias("started_at"),
    )
    return (
        lookup_join(
            bucketed_events, session_starts, [*USER_KEY_COLUMNS, "slot"], "inner"
        )
        .groupBy(*USER_KEY_COLUMNS, "started_at", "event_id")
        .agg(
            F.max("occurred_at").alias("last_at"),
            expr("bool_or(event_type = 'export') as is_export"),
        )
        .groupBy(*USER_KEY_COLUMNS, "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            count("*").alias("n_events"),
            count_if("is_export").alias("n_exports"),
        )
    )


def assign_burst_windows(events: DataFrame) -> DataFrame:
    """Assign each event to its two overlapping sliding windows, emitting one row per `window_start`."""
    sliding_window = window(
        "occurred_at", f"{BURST_MINUTES} minutes", f"{BURST_MINUTES // 2} minutes"
    )
    return events.withColumn("window_start", sliding_window["start"])


def detect_login_bursts(windowed_failures: DataFrame) -> DataFrame:
    """Return the windows in which a user has at least five distinct failed logins."""
    return (
        windowed_failures.groupBy(*USER_KEY_COLUMNS, "window_start")
        .agg(
            count_distinct("event_id").alias("n_failed"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
        .filter(col("n_failed") >= BURST_FAILURES)
    )


def active_users_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily and trailing 30-day active users of each application."""
    return estimate_active_users(read_input(spark, source, "audit_events"))
