"""Test CSV exports and upload chunks byte for byte against Python's CSV writer."""

import csv
import hashlib
import io
import random
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from tallyhall.exports.line_files import (
    EXTRACT_COLUMNS,
    UPLOAD_COLUMNS,
    csv_lines,
    upload_chunk_plan,
    upload_chunks,
)
from tallyhall.planning.exchange import csv_round_trip, ingest_plan_rows
from tallyhall.session import checkpoint
from tallyhall.sources.chunk_files import write_chunks
from tallyhall.sources.csv_files import (
    publish_csv,
    publish_records,
    read_csv,
    read_export,
)
from tallyhall.sources.inputs import read_input
from tallyhall.sources.tables import store
from tallyhall.sources.text_files import current_export
from tests.support import (
    query_duckdb,
    assert_same_rows,
    files_under,
    final_plan,
    make_df,
    collect_sorted,
    stopping_at,
    read_stored_table,
    write_source,
)


def reference_csv_bytes(header, rows) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue().encode()


def read_export_bytes(export) -> bytes:
    return b"".join(
        Path(export["location"], file["name"]).read_bytes() for file in export["files"]
    )


def expected_ledger_csv(source, columns) -> bytes:
    return reference_csv_bytes(
        columns,
        query_duckdb(
            source, f"select distinct {', '.join(columns)} from ledger_lines order by 1"
        ),
    )


def test_all_types_match_python_csv_formatting(spark, target):
    numbers = [
        0.0,
        -0.0,
        1.5,
        1e7,
        12345678.9,
        1e15,
        1e16,
        1.25e300,
        1e-4,
        0.00025,
        1e-5,
        float("nan"),
        float("-inf"),
    ]
    times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 120_000),
        datetime(2024, 1, 1, 0, 0, 0, 1),
    ]
    rows = [
        (i, number, times[i % 3], date(2024, 1, 2), Decimal("-0.50"), i % 2 == 0, "æøå")
        for i, number in enumerate(numbers)
    ] + [(99, *[None] * 6)]
    schema = "id int, x double, at timestamp_ntz, day date, net decimal(18,2), ok boolean, `a,b` string"
    df = make_df(spark, rows, schema)
    assert read_export_bytes(publish_csv(df, target, ["id"])) == reference_csv_bytes(
        df.columns, rows
    )


def test_random_strings_match_python_csv_and_round_trip(spark, target):
    rng, alphabet = random.Random(1), [*"a ,\"\r\n\\ø#\t\0'\ufeff", "\r\n"]
    rows = [
        (str(i), *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in "ab"))
        for i in range(5000)
    ]
    schema = "id string, a string, b string"
    export = publish_csv(make_df(spark, rows, schema), target, ["id"])
    assert read_export_bytes(export) == reference_csv_bytes(
        ["id", "a", "b"], sorted(rows)
    )
    assert_same_rows(
        read_export(spark, export, schema),
        [(*(text or None for text in row), None) for row in rows],
    )


def test_single_empty_field_is_quoted(spark, target):
    assert (
        read_export_bytes(
            publish_csv(make_df(spark, [("",), (None,)], "a string"), target)
        )
        == b'a\r\n""\r\n""\r\n'
    )


def test_empty_dataframe_writes_header_only(spark, target):
    export = publish_csv(
        make_df(spark, [], "a string, b int"), target, upper_case_header=True
    )
    assert (read_export_bytes(export), export["n_rows"], export["n_bytes"]) == (
        b"A,B\r\n",
        0,
        5,
    )


def test_duplicate_column_names_are_rejected_before_writing(spark, target):
    with pytest.raises(ValueError, match="id"):
        publish_csv(spark.range(1).selectExpr("id", "id as ID"), target)
    assert not Path(target).exists()


def test_rerun_replaces_export_unless_interrupted(spark, target):
    publish_csv(spark.range(1), target)
    committed = publish_csv(spark.range(2), target)
    with stopping_at("manifests"):
        publish_csv(spark.range(3), target)
    assert (
        current_export(spark, target) == committed
        and read_export_bytes(committed) == b"id\r\n0\r\n1\r\n"
    )


def test_ledger_extract_parts_concatenate_to_one_sorted_csv(spark, sample, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    csv_lines(session, sample, target=target)
    export = current_export(spark, f"{target}/exports/ledger_lines")
    assert len(export["files"]) > 5 and read_export_bytes(
        export
    ) == expected_ledger_csv(sample, EXTRACT_COLUMNS)
    for file in export["files"][1:]:
        content = Path(export["location"], file["name"]).read_bytes()
        records = list(csv.reader(io.StringIO(content.decode(), newline="")))
        assert (file["n_rows"], file["n_bytes"]) == (len(records), len(content))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_csv_round_trip_preserves_plan_rows(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = [
        [None if value == "" else value for value in row]
        for row in query_duckdb(source, "from plan_lines")
    ]
    assert_same_rows(csv_round_trip(spark, source), expected)


def test_ingest_validates_records_row_count_and_header(spark, empty, target):
    columns = read_input(spark, empty, "plan_lines").columns
    # Synthetic records: one valid, one with too few fields and one with too many.
    records_df = make_df(
        spark, [("1" + "," * 12,), ("2,budget",), ("3" + ",x" * 13,)], "record string"
    )
    export = publish_records(records_df, columns, f"{target}/files")
    assert [
        row.row_id for row in ingest_plan_rows(spark, export, target).collect()
    ] == [1]
    assert [
        text[0]
        for (text,) in collect_sorted(
            read_stored_table(spark, target, "quarantine/plan_files")
        )
    ] == ["2", "3"]
    with pytest.raises(ValueError, match="4 records were written"):
        ingest_plan_rows(spark, {**export, "n_rows": 4}, target)
    with pytest.raises(ValueError, match="header"):
        ingest_plan_rows(
            spark, publish_records(records_df, columns[::-1], f"{target}/files"), target
        )


def test_read_csv_requires_header_to_match_schema(spark, tmp_path):
    path = tmp_path / "plan.csv"
    path.write_bytes(b"code,n\r\n007,1\r\n")
    assert collect_sorted(read_csv(spark, [str(path)], "code string, n int")) == [
        ("007", 1, None)
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, [str(path)], "n int, code string").collect()


@pytest.mark.parametrize(
    "tables, sizes",
    [("sample", [40_000_000, 40_000]), ("awkward", [25, 7]), ("empty", [10])],
)
def test_upload_splits_csv_into_fixed_size_chunks(
    spark, request, target, tables, sizes
):
    source = request.getfixturevalue(tables)
    index_rows = collect_sorted(
        upload_chunks(spark, source, target=target, chunk_sizes=sizes)
    )
    expected_csv = expected_ledger_csv(source, UPLOAD_COLUMNS)
    for size in sizes:
        chunks = [
            expected_csv[start : start + size]
            for start in range(0, len(expected_csv), size)
        ]
        assert [
            path.read_bytes()
            for path in sorted(files_under(f"{target}/uploads/{size}/chunks"))
        ] == chunks
        assert [row[1:] for row in index_rows if row[0] == size] == [
            (n, len(chunk), hashlib.md5(chunk).hexdigest())
            for n, chunk in enumerate(chunks)
        ]


@pytest.mark.parametrize("size", [4_000, 200_000])
def test_only_chunks_spanning_partitions_are_shuffled(spark, sample, target, size):
    with patch("tallyhall.sources.chunk_files.store", wraps=store) as store_spy:
        upload_chunks(spark, sample, target=target, chunk_sizes=[size])
    index_df = store_spy.call_args.args[0]
    expected = expected_ledger_csv(sample, UPLOAD_COLUMNS)
    assert (
        b"".join(
            path.read_bytes()
            for path in sorted(files_under(f"{target}/uploads/{size}/chunks"))
        )
        == expected
    )
    assert final_plan(index_df).count("Exchange ") == 1
    shuffle_stage = (
        index_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert (
        shuffle_stage.shuffle().metrics().apply("dataSize").value() < len(expected) / 3
    )


@pytest.mark.parametrize("options", [{}, {"file_bytes": 1_003}])
def test_chunks_are_independent_of_input_partitioning_and_order(spark, target, options):
    rng = random.Random(2)
    content = rng.randbytes(1_003)
    rows = [
        (start, content[start : start + 25]) for start in range(0, len(content), 25)
    ] + [(50, b""), (75, None)]
    fragments_df = make_df(
        spark, rng.sample(rows, len(rows)), "byte_offset bigint, content binary"
    ).repartition(5)
    index_df = write_chunks(fragments_df, target, 16, **options)
    chunks = [content[start : start + 16] for start in range(0, len(content), 16)]
    assert [
        path.read_bytes() for path in sorted(files_under(f"{target}/chunks"))
    ] == chunks
    assert collect_sorted(index_df) == [
        (n, len(chunk), hashlib.md5(chunk).hexdigest())
        for n, chunk in enumerate(chunks)
    ]


def test_upload_preserves_nulls_and_deduplicates_records(spark, tmp_path, target):
    lines = [
        {"line_id": 2, "description": ""},
        {"line_id": 2},
        {"net": 1},
        {"line_id": 1, "description": "ø,"},
    ]
    upload_chunks(
        spark,
        write_source(tmp_path / "source", ledger_lines=lines * 2),
        target=target,
        chunk_sizes=[10],
    )
    content = b"".join(
        path.read_bytes() for path in sorted(files_under(f"{target}/uploads/10/chunks"))
    )
    assert content.decode() == 'line_id,net,description\r\n,1.00,\r\n1,,"ø,"\r\n2,,\r\n'


def test_chunk_plan_locates_records_spanning_chunks(spark, awkward):
    content = expected_ledger_csv(awkward, UPLOAD_COLUMNS)
    plan = upload_chunk_plan(spark, awkward, chunk_bytes=16).collect()
    assert any(row.last_chunk > row.first_chunk + 1 for row in plan)
    for line_id, offset, n_bytes, first_chunk, last_chunk in plan:
        assert content[offset:].startswith(b"%d," % line_id) and content[
            : offset + n_bytes
        ].endswith(b"\r\n")
        assert (first_chunk, last_chunk) == (offset // 16, (offset + n_bytes - 1) // 16)


def test_sorted_exports_shuffle_ledger_once(spark, sample):
    with patch(
        "tallyhall.exports.line_files.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        csv_lines(spark, sample)
    assert final_plan(checkpoint_spy.call_args.args[0]).count("Exchange ") == 1
    # The chunk plan's other exchanges transfer only one total per block.
    exchanges = re.findall(
        r"- (?:Exchange (\w+)|FileScan)", final_plan(upload_chunk_plan(spark, sample))
    )
    assert sorted(exchanges) == ["", "SinglePartition", "shufflepartitionidpassthrough"]


def test_restart_writes_only_missing_chunks(spark, target):
    def make_fragments_df(content: bytes):
        return make_df(spark, [(0, content)], "byte_offset bigint, content binary")

    with stopping_at("index"):
        write_chunks(make_fragments_df(b"abcd"), target, 4)
    files_before = files_under(f"{target}/chunks")
    assert not Path(target, "manifest.json").exists()
    assert write_chunks(make_fragments_df(b"abcdefgh"), target, 4).count() == 2
    assert files_before.items() < files_under(f"{target}/chunks").items()
    assert '"n_chunks": 2' in Path(target, "manifest.json").read_text()
    with pytest.raises(Exception, match="another file"):
        write_chunks(make_fragments_df(b"ABCDefgh"), target, 4)
    with pytest.raises(Exception, match="another file"):
        write_chunks(make_fragments_df(b"abcdef"), target, 4)
