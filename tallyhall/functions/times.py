"""Expressions on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    substring,
    to_date,
    trunc,
    when,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | str | None) -> Column:
    """Return a `timestamp_ntz` literal. Timezone-aware datetimes are converted to UTC first."""
    if isinstance(timestamp, datetime) and timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def minute_interval(minutes: int) -> Column:
    """Return an interval of `minutes` for timestamp arithmetic or duration comparisons."""
    return expr(f"interval {minutes} minutes")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def month_label(column: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(to_date(column).cast("string"), 1, 7)


def is_month(text: str) -> Column:
    """Return whether a string column matches yyyy-MM with a month from 01 to 12. False for null."""
    return coalesce(col(text).rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), lit(False))


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
