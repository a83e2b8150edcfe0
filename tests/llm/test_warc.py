"""Tests for the WARC writer, using both the library reader and manual parsing of its output."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhall.cli import main
from tallyhall.llm.__main__ import JOBS
from tallyhall.llm.queries import archived_pages
from tallyhall.llm.shard_files import PendingFile
from tallyhall.llm.warc import read_warc, write_warc
from tests.llm.support import (
    assert_query_matches_sql,
    random_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted, stopping_at

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL = [
    (
        page_id,
        f"http://example.org/{page_id}",
        random_text(page_id if page_id % 3 else 0, 200),
    )
    for page_id in range(120)
]


def make_pages(spark, rows):
    return with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))


def test_archived_pages_match_reference_sql(spark, sample):
    assert_query_matches_sql(spark, archived_pages, sample)


def test_edge_case_pages_round_trip(spark, target):
    # These synthetic URLs and payloads deliberately mimic WARC record syntax.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    long_page = random_text(1, 300_000)
    rows = [
        (9, "http://a.example/é x\r\nWARC-Type: revisit", "é" * 50),
        (5, None, "é" * 50),
        (7, "", "é" * 50),
        (1, "http://b.example", "x" * 99),
        (2, "http://b.example", "x" * 99),
        (3, "http://c.example", None),
        (4, "http://c.example", ""),
        (None, "http://d.example", warc_like_payload),
        (8, "http://e.example", long_page),
        (8, "http://e.example", long_page),
    ]
    write_warc(make_pages(spark, rows), target)
    records = {row.page_id: row for row in read_warc(spark, target).collect()}
    assert read_warc(spark, target).count() == 9
    for page_id, _, html in rows:
        payload, row, is_revisit = (
            (html or "").encode(),
            records[page_id],
            page_id in (7, 9),
        )
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        expected = ("revisit", 5, None) if is_revisit else ("response", None, payload)
        assert (row.record_type, row.refers_to, row.payload) == expected
    assert (
        records[9].url == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
        and records[5].url == "about:blank"
    )


def test_files_roll_over_by_size_in_id_order_regardless_of_input_partitioning(
    spark, tmp_path
):
    settings = {
        "file_bytes": 6_000,
        "n_shards": 3,
        "captured_at": datetime(2024, 5, 1, 12),
    }
    manifest = collect_sorted(
        write_warc(make_pages(spark, CRAWL), f"{tmp_path}/one", **settings)
    )
    rerun_manifest = collect_sorted(
        write_warc(
            make_pages(spark, CRAWL[::-1]).repartition(7),
            f"{tmp_path}/other",
            **settings,
        )
    )
    assert (
        manifest == rerun_manifest
        and len(manifest) > 12
        and {row[0] for row in manifest} == {0, 1, 2}
    )

    lines = []
    for _, name, n_bytes, sha256, *_ in manifest:
        content = (tmp_path / "other/files" / name).read_bytes()
        assert (
            len(content) == n_bytes <= 6_000
            and hashlib.sha256(content).hexdigest() == sha256
        )
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        lines += gzip.decompress(content).decode().split("\r\n")

    def get_header_values(field):
        return [
            line.removeprefix(f"{field}: ")
            for line in lines
            if line.startswith(f"{field}: ")
        ]

    assert get_header_values("Page-ID") == [str(page_id) for page_id in range(120)]
    assert set(get_header_values("WARC-Date")) == {"2024-05-01T12:00:00Z"}
    assert (
        get_header_values("WARC-Refers-To")
        == [get_header_values("WARC-Record-ID")[1]] * 39
    )


def test_writes_are_visible_only_after_manifest_commit(spark, target):
    write_warc(make_pages(spark, CRAWL[:5]), target)
    with stopping_at("manifest/versions"):
        write_warc(make_pages(spark, CRAWL), target)
    assert read_warc(spark, target).count() == 5
    files_after_crash = set(Path(target, "files").iterdir())
    write_warc(make_pages(spark, CRAWL), target)
    assert (
        read_warc(spark, target).count() == 120
        and set(Path(target, "files").iterdir()) == files_after_crash
    )


def test_uncommitted_file_is_cleaned_up(tmp_path):
    with PendingFile(tmp_path.as_uri()) as file:
        file.write(b"half a record")
    assert not list(tmp_path.iterdir())


def test_detects_corrupted_payload(spark, target):
    write_warc(make_pages(spark, [(1, "http://example.org", "the original")]), target)
    (path,) = Path(target, "files").iterdir()
    # Modify the payload to simulate corruption.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"replaced")
        )
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, target).collect()


def test_empty_input_produces_empty_archive(spark, target):
    assert (
        write_warc(make_pages(spark, []), target).isEmpty()
        and read_warc(spark, target).isEmpty()
    )


def test_cli_writes_archive(spark, sample, target):
    main(
        ["archived_pages", "--source", sample, "--target", target],
        {job.__name__: job for job in JOBS},
    )
    assert read_warc(spark, target).count() == len(
        table_rows(sample, "pages", "page_id")
    )
