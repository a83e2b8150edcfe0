"""Declarative data quality checks, batched into a single Spark job."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import TypedDict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lit,
)

from tallyhall.operators.unions import union_all

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A named check on a table. With `warn_only`, failures give the status 'warn' instead of 'fail'."""

    name: str
    table: str
    _: KW_ONLY
    warn_only: bool = False

    def count_failures(self, tables: Tables) -> DataFrame:
        """Return the failure count as a single-row, single-column DataFrame."""
        raise NotImplementedError


class RowCheck(Check):
    """A row-level check. All row-level checks on a table share one scan."""

    def violation(self) -> Column:
        """Return a predicate that is true for failing rows."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Counts the rows in which any of `columns` is null."""

    columns: Sequence[str]

    def violation(self) -> Column:
        return expr(" or ".join(f"`{name}` is null" for name in self.columns))


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Counts the rows whose `column` is not in `values`. Nulls are ignored; use `NotNull` to check them."""

    column: str
    values: Sequence[object]

    def violation(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Satisfies(RowCheck):
    """Counts the rows for which the SQL `condition` is false."""

    condition: str

    def violation(self) -> Column:
        return ~expr(self.condition)


@dataclass(frozen=True)
class Unique(Check):
    """Counts the duplicated keys formed by `columns`. Keys containing a null are ignored."""

    columns: Sequence[str]

    def count_failures(self, tables: Tables) -> DataFrame:
        key_counts = (
            tables[self.table]
            .dropna(subset=list(self.columns))
            .groupBy(*self.columns)
            .count()
        )
        return key_counts.selectExpr("count_if(count > 1)")


@dataclass(frozen=True)
class Relationship(Check):
    """Counts the rows whose non-null foreign key `column` has no match in `parent_column` of `parent_table`."""

    column: str
    parent_table: str
    parent_column: str

    def count_failures(self, tables: Tables) -> DataFrame:
        key_counts = (
            tables[self.table].groupBy(col(self.column).alias("key")).count().dropna()
        )
        parent_keys = (
            tables[self.parent_table]
            .select(col(self.parent_column).alias("key"))
            .distinct()
        )
        return key_counts.join(parent_keys, "key", "left_anti").selectExpr(
            "coalesce(sum(count), 0)"
        )


@dataclass(frozen=True)
class SumsTo(Check):
    """Counts the groups, keyed by `group`, whose `column` does not sum to `expected`. Nulls count as 0.

    If `row_id` is set, redelivered rows are deduplicated before summing.
    """

    group: Sequence[str]
    column: str
    expected: int
    row_id: str | None = None

    def count_failures(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        if self.row_id:
            df = df.select(self.row_id, *self.group, self.column).distinct()
        sums = df.groupBy(*self.group).agg(
            coalesce(F.sum(self.column), lit(0)).alias("_sum")
        )
        return sums.select(count_if(col("_sum") != self.expected))


class CheckResult(TypedDict):
    """The result of one check. Includes a failure count but no row data, which may be confidential."""

    table_name: str
    test_name: str
    status: str
    failures: int | None


def run_checks(checks: Sequence[Check], tables: Tables) -> list[CheckResult]:
    """Run all `checks`. A check that cannot be executed gets the status 'error' and does not stop the others."""
    counts = _count_failures(dict(enumerate(checks)), tables) if checks else {}
    return [
        CheckResult(
            table_name=check.table,
            test_name=check.name,
            status=_status(check, count),
            failures=count,
        )
        for check, count in zip(checks, map(counts.get, range(len(checks))))
    ]


def _status(check: Check, failures: int | None) -> str:
    if failures is None:
        return "error"
    if failures == 0:
        return "pass"
    return "warn" if check.warn_only else "fail"


def _count_failures(checks: Mapping[int, Check], tables: Tables) -> dict[int, int]:
    """Return failure counts by check index. If the batched job fails, retry each check individually."""
    try:
        return dict(map(tuple, _failure_counts(checks, tables).collect()))
    except (PySparkException, Py4JJavaError, KeyError) as error:
        if len(checks) == 1:
            log.warning(
                "Test %s could not be run: %s", next(iter(checks.values())).name, error
            )
            return {}
    individual_counts = (
        _count_failures({index: check}, tables) for index, check in checks.items()
    )
    return {
        index: count for counts in individual_counts for index, count in counts.items()
    }


def _failure_counts(checks: Mapping[int, Check], tables: Tables) -> DataFrame:
    count_dfs, row_check_exprs = [], defaultdict(list)
    for index, check in checks.items():
        if isinstance(check, RowCheck):
            row_check_exprs[check.table] += [lit(index), count_if(check.violation())]
        else:
            count_dfs.append(check.count_failures(tables).select(lit(index), "*"))
    for table, map_args in row_check_exprs.items():
        count_dfs.append(
            tables[table]
            .select(create_map(*map_args).alias("counts"))
            .select(explode("counts"))
        )
    return union_all(df.toDF("number", "failures") for df in count_dfs)
