"""Streaming sessionisation and failed-login alerts from audit events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    year,
)

from tallyhall.audit.activity import (
    SESSION_GAP_MINUTES,
    USER_KEY_COLUMNS,
    detect_login_bursts,
    assign_burst_windows,
    sessionise_events,
)
from tallyhall.audit.events import FAILED_LOGIN, filter_user_events
from tallyhall.functions.times import minute_interval, month_label
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.unions import union_all
from tallyhall.session import checkpoint
from tallyhall.sources.inputs import stream_input
from tallyhall.sources.tables import CommitMetadata, Table
from tallyhall.streaming.refresh import Refresh

USER_BUCKETS = 16


def _month_index(timestamp: Column) -> Column:
    """Convert a timestamp to a sequential month index."""
    return year(timestamp) * 12 + F.month(timestamp)


def _user_bucket() -> Column:
    return pmod(xxhash64(*USER_KEY_COLUMNS), lit(USER_BUCKETS))


def _places(user_months_df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (user bucket, month) pairs."""
    return user_months_df.select(_user_bucket(), "month").distinct().collect()


def _rebuild_affected_sessions(
    sessions_table: Table,
    events_table: Table,
    new_events_df: DataFrame,
    notes: CommitMetadata,
) -> None:
    """Recompute each user's sessions in the months within one session gap of any of their new events."""
    gap = minute_interval(SESSION_GAP_MINUTES)
    occurred_at = col("occurred_at")
    affected_month = explode(
        array(_month_index(occurred_at - gap), _month_index(occurred_at + gap))
    )
    affected_months_df = checkpoint(
        new_events_df.select(
            *USER_KEY_COLUMNS, affected_month.alias("month")
        ).distinct()
    )
    bucket_months = _places(affected_months_df)
    partitions = []
    for label in sessions_table.partitions():
        partition_bucket, first_month, last_month = map(int, label.split("."))
        if any(
            bucket == partition_bucket and first_month <= month <= last_month
            for bucket, month in bucket_months
        ):
            partitions.append(label)

    session_months = sequence(
        _month_index(col("started_at")), _month_index(col("ended_at"))
    )
    candidates_df = lookup_join(
        sessions_table.read(partitions),
        affected_months_df.groupBy(*USER_KEY_COLUMNS).agg(
            collect_set("month").alias("reached")
        ),
        USER_KEY_COLUMNS,
    )
    needs_rebuild = arrays_overlap(session_months, "reached").eqNullSafe(True)

    # Where a session extends beyond the affected months, reprocess only that session's events from the extra months.
    extra_month = explode(array_except(session_months, "reached")).alias("month")
    extra_months_df = candidates_df.filter(needs_rebuild).select(
        *USER_KEY_COLUMNS, extra_month, "started_at", "ended_at"
    )
    required_months_df = checkpoint(union_all([affected_months_df, extra_months_df]))
    history_df = events_table.read(
        [f"{bucket}.{month}" for bucket, month in _places(required_months_df)]
    )
    events_df = lookup_join(
        history_df.withColumn("month", _month_index(occurred_at)),
        required_months_df,
        [*USER_KEY_COLUMNS, "month"],
        "inner",
    )
    events_df = events_df.filter(
        "started_at is null or occurred_at between started_at and ended_at"
    )
    rebuilt_df = sessionise_events(checkpoint(events_df.select(*history_df.columns)))
    sessions_table.replace_partitions(
        candidates_df.filter(~needs_rebuild).drop("reached").unionByName(rebuilt_df),
        partitions,
        notes,
    )


def audit_sessions_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionise incoming audit events by user for access reviews. A late event may merge two sessions."""
    refresh = Refresh(spark, "audit_sessions", target, every)
    events_table = refresh.table(
        "events", concat_ws(".", _user_bucket(), _month_index(col("occurred_at")))
    )
    first_month = _month_index(col("started_at"))
    last_month = _month_index(col("ended_at"))
    sessions_table = refresh.table(
        "sessions", concat_ws(".", _user_bucket(), first_month, last_month)
    )

    def process_batch(new_events_df: DataFrame, notes: CommitMetadata) -> None:
        if sessions_table.exists():
            _rebuild_affected_sessions(
                sessions_table, events_table, new_events_df, notes
            )
        else:
            sessions_table.append(sessionise_events(new_events_df), notes)

    columns = [*USER_KEY_COLUMNS, "event_id", "occurred_at", "event_type"]
    stream_df = filter_user_events(stream_input(spark, source, "audit_events")).select(
        *columns
    )
    return refresh.for_new_rows(
        stream_df, columns, events_table, sessions_table, process_batch
    )


def failed_login_stream(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on bursts of failed logins in incoming audit logs, upserting each alert as more failures arrive."""
    refresh = Refresh(spark, "failed_logins", target, every)
    failures_table = refresh.table("failures", month_label("window_start"))
    alerts_table = refresh.table("alerts", month_label("window_start"))
    alert_key = [*USER_KEY_COLUMNS, "window_start"]

    def process_batch(new_failures_df: DataFrame, notes: CommitMetadata) -> None:
        history_df = (
            failures_table.rows_sharing(new_failures_df, alert_key)
            if alerts_table.exists()
            else new_failures_df
        )
        alerts_table.upsert(detect_login_bursts(history_df), alert_key, notes)

    columns = [*alert_key, "event_id", "occurred_at"]
    failed_logins_df = filter_user_events(
        stream_input(spark, source, "audit_events")
    ).filter(col("event_type") == FAILED_LOGIN)
    return refresh.for_new_rows(
        assign_burst_windows(failed_logins_df).select(*columns),
        columns,
        failures_table,
        alerts_table,
        process_batch,
    )
