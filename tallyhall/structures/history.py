"""SCD Type 2 history of structure members, rebuilt from all extracts or updated incrementally.

A version is a maximal run of consecutive extracts in which a member's state is unchanged. It is valid
from the first extract of the run (inclusive) to the first extract after the run (exclusive). `valid_to`
is null for a current version. A member that is deleted and later reappears starts a new version.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lead, lit, when

from tallyhall.session import new_scratch_path
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal
from tallyhall.sources.tables import Table
from tallyhall.structures.extracts import STATE_COLUMNS

_CURRENT = "current"


def rebuild_versions(extracts: DataFrame, extract_dates: Sequence[date]) -> DataFrame:
    """Build all member versions from the extracts for `extract_dates`, which must be sorted.

    After deduplication a member has one row per extract, which bounds the window partition size.
    """
    member_states = (
        extracts.distinct()
        .withColumn("calendar", nested_literal(extract_dates, "array<date>"))
        .selectExpr(
            "member_id",
            "extract_date",
            "get(calendar, int(array_position(calendar, extract_date))) as next_date",
            f"struct({', '.join(STATE_COLUMNS)}) as state",
        )
    )
    window = Window.partitionBy("member_id").orderBy("extract_date")
    is_same_version = lag("next_date").over(window).eqNullSafe(col("extract_date")) & (
        lag("state").over(window) == col("state")
    )
    return (
        member_states.withColumn(
            "valid_from",
            F.max(when(~is_same_version, col("extract_date"))).over(window),
        )
        .withColumn(
            "is_last", ~lead("valid_from").over(window).eqNullSafe(col("valid_from"))
        )
        .filter("is_last")
        .selectExpr("member_id", "valid_from", "next_date as valid_to", "state.*")
    )


def apply_scd2_changes(
    current: DataFrame, extract: DataFrame, extract_date: date
) -> DataFrame:
    """Apply a full `extract` to the `current` versions, keeping or closing each one and opening new ones."""
    state_expr = f"struct({', '.join(STATE_COLUMNS)})"
    joined = current.selectExpr("member_id", "valid_from", f"{state_expr} as old").join(
        extract.distinct().selectExpr("member_id", f"{state_expr} as new"),
        "member_id",
        "full",
    )
    versions_expr = f"""stack(2,
        valid_from, if(old <=> new, null, date '{extract_date}'), old,
        date '{extract_date}', null, if(old <=> new, null, new)) as (valid_from, valid_to, state)"""
    stacked = joined.selectExpr("member_id", versions_expr).filter("state is not null")
    return stacked.select("member_id", "valid_from", "valid_to", "state.*")


def reconstruct_extracts(
    versions: DataFrame, extract_dates: Sequence[date]
) -> DataFrame:
    """Reconstruct the extracts for `extract_dates` from a history that covers those dates."""
    valid_dates = expr(
        "filter(calendar, day -> day >= valid_from and (day < valid_to) is not false)"
    )
    with_calendar = versions.withColumn(
        "calendar", nested_literal(extract_dates, "array<date>")
    )
    return with_calendar.select(
        "member_id", explode(valid_dates).alias("extract_date"), *STATE_COLUMNS
    )


class MemberHistory:
    """The history table, partitioned into current and closed versions so that a merge never rereads closed ones."""

    def __init__(self, spark: SparkSession, target: str):
        partition_by = when(col("valid_to").isNull(), _CURRENT).otherwise("closed")
        self.table = Table(
            spark, f"{target}/snapshots/member_history", partition_by, regroup=False
        )

    def covered(self) -> dict[date, int]:
        """Return the row count at ingestion of each extract in the history, keyed by date, oldest first."""
        entries = self.table.manifest().notes.get("covered", [])
        return {date.fromisoformat(day): n_rows for day, n_rows in entries}

    def as_of(self) -> date | None:
        """Return the date of the latest extract in the history."""
        return max(self.covered(), default=None)

    def rebuild(self, extracts: DataFrame, row_counts: Mapping[date, int]) -> None:
        """Rebuild and overwrite the history from the extracts listed in `row_counts`."""
        versions = rebuild_versions(
            extracts.filter(col("extract_date").isin(*row_counts)), sorted(row_counts)
        )
        self.table.replace(versions, {"covered": sorted(row_counts.items())})

    def catch_up(self, extracts: DataFrame, row_counts: Mapping[date, int]) -> None:
        """Ingest the extracts listed in `row_counts` that are new or whose row count has changed.

        A newer extract is merged with the current versions only. Backdated rows are combined with extracts
        reconstructed from the history, so the originals are no longer needed. A missing history is built in one pass.
        """
        if not self.table.exists():
            self.rebuild(extracts, row_counts)
        covered = self.covered()
        pending = sorted(
            day for day, n_rows in row_counts.items() if covered.get(day) != n_rows
        )
        if pending and covered and pending[0] <= max(covered):
            late = extracts.filter(col("extract_date").isin(pending)).select(
                "member_id", "extract_date", *STATE_COLUMNS
            )
            reconstructed = reconstruct_extracts(
                self.table.read(), [day for day in covered if day not in pending]
            )
            self.rebuild(reconstructed.union(late), {**covered, **row_counts})
            return
        for day in pending:
            covered[day] = row_counts[day]
            versions = apply_scd2_changes(
                self.table.read([_CURRENT]),
                extracts.filter(col("extract_date") == day),
                day,
            )
            self.table.replace_partitions(
                versions, [_CURRENT], {"covered": list(covered.items())}
            )


def extract_sizes(extracts: DataFrame) -> dict[date, int]:
    """Return the row count of each extract, oldest first."""
    return dict(sorted(extracts.groupBy("extract_date").count().collect()))


def merge_actions(history: DataFrame, extract_date: date | None) -> DataFrame:
    """Label each version with the merge action applied to it on `extract_date`."""
    opened = history.filter(col("valid_from") == extract_date).select(
        "member_id", lit(True).alias("is_reopened")
    )
    action = (
        when(col("valid_from") == extract_date, "inserted")
        .when((col("valid_to") == extract_date) & col("is_reopened"), "superseded")
        .when(col("valid_to") == extract_date, "deleted")
        .otherwise("kept")
    )
    return (
        history.join(opened, "member_id", "left")
        .withColumn("merge_action", action)
        .drop("is_reopened")
    )


def member_history(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild and write the full SCD Type 2 history of every structure member from all extracts."""
    extracts = read_input(spark, source, "structure_extracts")
    history = MemberHistory(spark, target or new_scratch_path(spark, "member_history"))
    history.rebuild(extracts, extract_sizes(extracts))
    return history.table.read().selectExpr(
        "member_id",
        "valid_from",
        "valid_to",
        "valid_to is null as is_current",
        *STATE_COLUMNS,
    )


def member_snapshot_merge(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Merge the latest extract into the stored history, opening and closing versions only for changed members.

    If the history is missing or out of date, it is first backfilled through the second-latest extract.
    """
    extracts = read_input(spark, source, "structure_extracts")
    row_counts = extract_sizes(extracts)
    history = MemberHistory(spark, target or new_scratch_path(spark, "member_history"))
    history.catch_up(extracts, dict(list(row_counts.items())[:-1]))
    history.catch_up(extracts, row_counts)
    return merge_actions(history.table.read(), history.as_of())
