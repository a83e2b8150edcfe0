"""Test helpers for building input directories and comparing results."""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.sources.folders import Folder
from tallyhall.sources.inputs import SCHEMAS
from tallyhall.sources.tables import Table
from tallyhall.specifications import get_reference_sql


@cache
def _arrow_schema(table: str) -> pa.Schema:
    columns = re.sub(r"array<(string|struct<[^<>]*>)>", r"\1[]", SCHEMAS[table])
    columns = (
        columns.replace("<", "(")
        .replace(">", ")")
        .replace("timestamp_ntz", "timestamp")
    )
    with duckdb.connect() as conn:
        conn.execute(f"create table blank ({columns})")
        return pa.table(conn.sql("from blank")).schema


def write_source(folder: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table and create any other missing tables as empty."""
    for name in SCHEMAS:
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), _arrow_schema(name)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers on every scan."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def read_stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the current version of a stored table."""
    return Table(spark, f"{target}/{name}").read()


def finished_steps(target: str, job: str, run_id: str) -> dict[str, Any]:
    """Return each step's result from the run journal, ordered by completion time."""
    records = [
        json.loads(path.read_text())
        for path in Path(target, "runs", job, run_id).glob("[!.]*.json")
    ]
    return {
        record["step"]: record["result"]
        for record in sorted(records, key=lambda record: record["finished_at"])
    }


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(place: str) -> Iterator[None]:
    """Inject a crash just before writing a control file whose path contains `place`, and assert the block fails."""
    original_add_file = Folder.add_file
    blocked_files = []

    def add_file_or_crash(folder: Folder, name: str, content: bytes) -> None:
        if place in f"{folder.path}/{name}":
            blocked_files.append(name)
            raise SimulatedCrash(place)
        original_add_file(folder, name, content)

    expected_errors = (SimulatedCrash, ExceptionGroup, StreamingQueryException)
    with patch.object(Folder, "add_file", add_file_or_crash), pytest.raises(
        expected_errors
    ):
        yield
    assert blocked_files, f"the job never came to {place}"


def query_duckdb(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables in `source` and return its rows."""
    return _execute_duckdb(source, sql)[1]


def _execute_duckdb(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            conn.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""

    def sort_key(value):
        return (
            (1, 0)
            if value is None
            else (0, float(f"{value:.6g}") if isinstance(value, float) else value)
        )

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(result: DataFrame, job: Callable, source: str) -> None:
    """Assert that `result` has the same columns and rows as the job's reference SQL run on `source`."""
    columns, rows = _execute_duckdb(source, get_reference_sql(job))
    assert result.columns == columns, f"found {result.columns}, expected {columns}"
    assert_same_rows(result, rows)


def files_under(folder: Path | str) -> dict[Path, int]:
    """Recursively map each non-hidden file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("[!._]*")
        if path.is_file()
    }


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def shuffles_of_writes(place: str) -> Iterator[list[str]]:
    """Record the shuffle types in the plans of DataFrames that the block writes to paths containing `place`."""
    original_write = DataFrameWriter.parquet
    shuffle_types = []

    def record_shuffles_and_write(
        writer: DataFrameWriter, path: str, **options: Any
    ) -> None:
        if place in path:
            shuffle_types.extend(
                re.findall(r"- Exchange (\w+)", final_plan(writer._df))
            )
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_shuffles_and_write):
        yield shuffle_types
