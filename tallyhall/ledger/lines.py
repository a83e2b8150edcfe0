"""Helpers for deduplicating ledger lines and joining them to segment members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhall.operators.joins import broadcast_if_small, lookup_join

LEDGERS = ("cash", "accrual")


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `line_id` and `columns`, dropping duplicates caused by redelivery.

    Rows that share a `line_id` are exact duplicates, so only the requested columns need to be shuffled and compared.
    """
    return lines.select("line_id", *columns).distinct()


def get_segment_members(members: DataFrame, segment: str) -> DataFrame:
    """Return the members of `segment`, one row per member and year."""
    return members.filter(col("segment") == segment)


def with_state_account(
    lines: DataFrame, members: DataFrame, *columns: str
) -> DataFrame:
    """Add state account `columns` (SQL expressions) by joining on `fk_state_account`, dropping unmatched lines."""
    accounts = get_segment_members(members, "state_account").selectExpr(
        "pk as fk_state_account", *columns
    )
    return lookup_join(
        lines, broadcast_if_small(accounts, members), ["fk_state_account"], "inner"
    )
