"""Keep stored rows in sync with the state accounts they reference (a late-arriving dimension).

Members are loaded separately from the ledger, so one may be added, updated or deleted after lines that reference it
were stored. Rows with an unknown member go to a pending partition, so a new member requires scanning only that
partition. The rest of the table is scanned only when a known member has been updated or deleted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyhall.ledger.lines import get_segment_members
from tallyhall.operators.joins import (
    BROADCAST_FILE_BYTES,
    broadcast_if_small,
    files_fit_size_limit,
    lookup_join,
)
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import Table
from tallyhall.streaming.refresh import Refresh

PENDING_PARTITION = "waiting"
_KEY = ["fk_state_account"]


def partition_or_pending(partition_value: Column) -> Column:
    """Return `partition_value`, or the pending partition for rows that `StateAccounts.resolve` left pending."""
    return when(col("waits_for").isNull(), partition_value).otherwise(PENDING_PARTITION)


class StateAccounts:
    """A per-refresh snapshot of selected state account `columns`, given as SQL expressions."""

    def __init__(self, refresh: Refresh, source: str, *columns: str):
        self._copy = Table(refresh.spark, f"{refresh.folder}/state_accounts")
        self._source, self._columns = source, columns
        self._current = self._read_source()

    def resolve(self, df: DataFrame) -> DataFrame:
        """Look up the member columns by `fk_state_account`. For unmatched rows, `waits_for` holds that key."""
        members = broadcast_if_small(
            self._current.withColumn("is_member", lit(True)), self._current
        )
        joined = lookup_join(df.drop(*self._current.columns[1:]), members, _KEY)
        return joined.withColumn(
            "waits_for", expr("if(is_member, null, fk_state_account)")
        ).drop("is_member")

    def resolves_in_place(self) -> bool:
        """Return whether the dimension is small enough to broadcast, so that `resolve` needs no shuffle."""
        return files_fit_size_limit(self._current, BROADCAST_FILE_BYTES)

    def catch_up(
        self, table: Table, account_keys: Column, restate: Callable[[set[str]], None]
    ) -> None:
        """Reload the members and call `restate` to re-resolve the affected partitions of `table`.

        `account_keys` gives the state account keys of a stored row. The snapshot keeps both the old and new version
        of a member until the table is restated, so the next call recovers from an interruption at any point.
        """
        self._current = current = self._read_source()
        if not self._copy.exists():
            self._copy.replace(current)
            return
        if not (new_versions := current.exceptAll(self._copy.read())).isEmpty():
            self._copy.append(new_versions)
        outdated = self._copy.read().exceptAll(current)
        has_outdated = not outdated.isEmpty()

        def find_partitions(members: DataFrame, df: DataFrame) -> set[str]:
            keyed = df.withColumn(*_KEY, account_keys)
            return table.partitions_of(
                lookup_join(keyed, members.select(*_KEY), _KEY, "left_semi")
            )

        stale = (
            find_partitions(current, table.read([PENDING_PARTITION]))
            if PENDING_PARTITION in table.partitions()
            else set()
        )
        if has_outdated and table.exists():
            stale |= find_partitions(outdated, table.read())
        if stale:
            restate(stale)
        if has_outdated:
            self._copy.replace(current)

    def _read_source(self) -> DataFrame:
        members = get_segment_members(
            read_input(self._copy.spark, self._source, "segment_members"),
            "state_account",
        )
        return members.selectExpr("pk as fk_state_account", *self._columns)
