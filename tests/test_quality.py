"""Tests for data quality checks, alerts, source freshness and object cleanup reports."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhall.catalog.listings import unused_objects_report, waste_dry_run
from tallyhall.quality.checks import (
    Satisfies,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from tallyhall.quality.freshness import source_freshness
from tallyhall.quality.results import quality_alerts
from tallyhall.quality.suites import table_tests
from tallyhall.sources.tables import Table
from tallyhall.sources.text_files import current_export
from tests.support import (
    make_df,
    collect_sorted,
    stopping_at,
    read_stored_table,
    write_source,
)


@pytest.fixture
def tables(spark):
    return {
        "items": make_df(
            spark, [(1, "7"), (1, "seven"), (None, "8")], "id int, size string"
        )
    }


def test_check_error_does_not_abort_other_checks(tables):
    checks = [
        NotNull("filled", "items", ["id"], warn_only=True),
        NotNull("no_such_column", "items", ["weight"]),
        Satisfies(
            "fails_while_running", "items", "assert_true(size != 'seven') is null"
        ),
        Relationship("no_such_table", "items", "id", "shelves", "id"),
        Unique("id_unique", "items", ["id"]),
        Unique("size_unique", "items", ["size"]),
    ]
    results = [
        (result["status"], result["failures"]) for result in run_checks(checks, tables)
    ]
    assert results == [("warn", 1), *[("error", None)] * 3, ("fail", 1), ("pass", 0)]


def test_results_are_stored_once_per_run(spark, awkward, target):
    for run_id in ("monday", "tuesday", "tuesday"):
        table_tests(spark, awkward, target=target, run_id=run_id)
    counts_df = (
        read_stored_table(spark, target, "meta/test_results").groupBy("run_id").count()
    )
    assert collect_sorted(counts_df) == [("monday", 9), ("tuesday", 9)]


def test_alerts_are_deduplicated_per_result(spark, tmp_path, target):
    for day in (1, 1, 2):
        result = {
            "result_id": day,
            "table_name": "t",
            "test_name": "x",
            "executed_at": datetime(2024, 1, day),
        }
        source = write_source(
            tmp_path / "source", test_results=[{**result, "status": "fail"}]
        )
        quality_alerts(spark, source, target=target)
    assert collect_sorted(
        read_stored_table(spark, target, "meta/alert_outbox").select(
            "result_id", "is_new"
        )
    ) == [(1, True), (2, False)]


def test_freshness_thresholds_are_exclusive_and_configurable(spark, tmp_path, target):
    load_times = {
        "a": datetime(2024, 1, 1, 11),
        "b": datetime(2024, 1, 1, 10),
        "c": datetime(2024, 1, 1, 9, 59, 59, 999999),
    }
    records = [
        {"feed": feed, "landed_at": landed_at} for feed, landed_at in load_times.items()
    ]
    source = write_source(tmp_path / "source", landed_records=records)
    noon = datetime(2024, 1, 1, 12)
    source_freshness(
        spark,
        source,
        target=target,
        checked_at=noon,
        warn_after_hours=1,
        error_after_hours=2,
    )
    freshness_df = read_stored_table(spark, target, "meta/freshness").filter(
        "table_name = 'landed_records'"
    )
    assert collect_sorted(freshness_df.select("feed", "status")) == [
        ("a", "pass"),
        ("b", "warn"),
        ("c", "error"),
    ]


def test_unused_objects_report_is_partitioned_by_data_product(spark, sample, target):
    unused_objects_report(spark, sample, target=target)
    assert Table(spark, f"{target}/reports/unused_objects").partitions() == {
        "account_model",
        "property",
    }


def read_exported_json(spark, target: str) -> dict:
    export = current_export(spark, f"{target}/reports/waste")
    return json.loads(
        b"".join(
            Path(export["location"], file["name"]).read_bytes()
            for file in export["files"]
        )
    )


def test_waste_report_is_json_with_fenced_code_block(spark, sample, target):
    names = sorted(
        row.object_name for row in waste_dry_run(spark, sample, target=target).collect()
    )
    assert names and read_exported_json(spark, target) == {
        "dump": "```\n" + "\n".join(names) + "\n```"
    }


def test_empty_waste_report_is_still_exported(spark, sample, target):
    assert waste_dry_run(
        spark, sample, target=target, run_date=date(1990, 1, 1)
    ).isEmpty()
    assert read_exported_json(spark, target) == {"dump": "```\n```"}


def test_failed_dry_run_publishes_no_report(spark, awkward, target):
    with stopping_at("reports/waste"):
        waste_dry_run(spark, awkward, target=target)
    with pytest.raises(FileNotFoundError):
        read_exported_json(spark, target)


def test_large_waste_report_is_one_json_document_across_part_files(
    spark, tmp_path, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = sorted(f'db."blå\\\n{number}"]_drp_202401' for number in range(25_000))
    objects = [
        {"entry_id": entry_id, "listing": "catalog", "full_name": name}
        for entry_id, name in enumerate(names)
    ]
    waste_dry_run(
        session, write_source(tmp_path / "source", db_objects=objects), target=target
    )
    assert read_exported_json(spark, target) == {
        "dump": "```\n" + "\n".join(names) + "\n```"
    }
    assert len(current_export(spark, f"{target}/reports/waste")["files"]) > 5
