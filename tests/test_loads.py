"""Tests for raw zone loads, quarantine handling and load reports."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from tallyhall.monitoring.logs import load_status_documents, status_log_load
from tallyhall.planning.landing import load_plan_files
from tallyhall.planning.loads import budget_forecast_load, tertial_forecast_load
from tallyhall.sources.inputs import SEGMENTS
from tallyhall.sources.raw_zone import RawTable
from tallyhall.sources.tables import Table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    files_under,
    collect_sorted,
    stopping_at,
    read_stored_table,
    write_source,
)


def plan_row(
    row_id, run_id, month, amount="1", period="2024-01", feed="forecast_tertial"
):
    landing_metadata = {
        "feed": feed,
        "run_id": run_id,
        "landed_at": datetime(2024, month, 1),
    }
    return {
        "row_id": row_id,
        **landing_metadata,
        "period_name": period,
        "amount": amount,
    }


def test_plan_load_quarantines_invalid_rows_and_reports_counts(spark, tmp_path, target):
    amounts_and_periods = [
        ("1", "2024-01"),
        (" 2.5 ", "2024-01"),
        ("1,5", "2024-01"),
        (None, "2024-02"),
        ("1", "2024-13"),
    ]
    rows = [
        plan_row(row_id, "june", 6, *values, feed="budget")
        for row_id, values in enumerate(amounts_and_periods)
    ]
    source = write_source(
        tmp_path / "source", plan_lines=[*rows, plan_row(9, "march", 3, feed="budget")]
    )
    for run_id, counts in [
        ("june", [5, 3, 1, 1]),
        ("june", [5, 3, 1, 1]),
        ("march", [1, 0, 0, 1]),
    ]:
        plan_df = budget_forecast_load(
            spark, source, target=target, feeds=["budget"], run_id=run_id
        )
        assert collect_sorted(plan_df.select("row_id", "amount")) == [
            (1, Decimal("2.50"))
        ]
        expected_report = {
            "run_ids": [run_id],
            **dict(zip(["n_read", "n_rejected", "n_superseded", "n_kept"], counts)),
        }
        assert (
            Table(spark, f"{target}/marts/budget").manifest().notes == expected_report
        )
    rejected_df = read_stored_table(spark, target, "quarantine/budget").select(
        "row_id", "reason"
    )
    assert collect_sorted(rejected_df) == [
        (2, "bad_amount"),
        (3, "missing_amount"),
        (4, "bad_period"),
    ]


def write_landing_file(path: Path, *records: str, header: bool = True) -> None:
    columns = (
        f"row_id,feed,run_id,landed_at,period_name,{','.join(SEGMENTS)},amount,remark"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            f"{line}\r\n" for line in [columns if header else columns[::-1], *records]
        ).encode()
    )


def make_csv_record(
    row_id: int,
    run_id: str,
    month: int,
    account: str,
    amount: str,
    feed: str = "budget",
) -> str:
    return f'{row_id},{feed},{run_id},2024-{month:02d}-01 06:00:00,2024-01,,{account},,,,,{amount},"a ""b"",\r\nc "'


def test_file_load_is_idempotent_and_overwrites_redelivered_runs(
    spark, tmp_path, target
):
    landing_dir = tmp_path / "landing"

    def run_load() -> list[tuple]:
        return collect_sorted(
            load_plan_files(spark, str(landing_dir), target=target).drop(
                "feed", "landed_at"
            )
        )

    landing_dir.mkdir()
    assert run_load() == []
    write_landing_file(
        landing_dir / "june/1.csv",
        make_csv_record(1, "june", 6, "a", "1"),
        make_csv_record(2, "june", 6, "a", "2"),
    )
    write_landing_file(
        landing_dir / "june/2.csv", make_csv_record(3, "june", 6, "b", "n/a")
    )
    with stopping_at("meta/plan_files"):
        run_load()
    assert run_load() == [("june", True, 3, 1, 1, 1, 2)]
    raw_files = files_under(f"{target}/raw")
    assert (
        run_load() == [("june", True, 3, 1, 1, 1, 2)]
        and files_under(f"{target}/raw") == raw_files
    )
    [rejected] = read_stored_table(spark, target, "quarantine/budget").collect()
    assert (rejected.reason, rejected.remark) == (
        "bad_amount",
        'a "b",\r\nc ',
    ) and rejected.file.endswith("june/2.csv")

    write_landing_file(
        landing_dir / "march/1.csv", make_csv_record(4, "march", 3, "a", "7")
    )
    write_landing_file(
        landing_dir / "june/2.csv", make_csv_record(3, "june", 6, "b", "30")
    )
    assert run_load() == [
        ("june", True, 3, 0, 1, 2, 32),
        ("march", False, 1, 0, 0, 1, 7),
    ]
    write_landing_file(
        landing_dir / "june again/1.csv", make_csv_record(5, "june", 6, "c", "9")
    )
    assert run_load() == [
        ("june", True, 1, 0, 0, 1, 9),
        ("march", False, 1, 0, 0, 1, 7),
    ]
    assert collect_sorted(
        read_stored_table(spark, target, "raw/budget").select("row_id")
    ) == [(4,), (5,)]
    assert read_stored_table(spark, target, "quarantine/budget").isEmpty()


def test_quarantines_bad_header_files_and_malformed_records(spark, tmp_path, target):
    # The malformed records and the path-like feed name are synthetic test data.
    valid_record = make_csv_record(1, "", 6, "a", "1", feed="..")
    write_landing_file(
        tmp_path / "landing/right.csv",
        valid_record,
        "2,budget",
        f"{valid_record},more",
        valid_record.replace("2024-06", "June"),
    )
    write_landing_file(
        tmp_path / "landing/wrong.csv",
        make_csv_record(3, "june", 6, "a", "1"),
        header=False,
    )
    for _ in range(2):
        report_df = load_plan_files(spark, f"{tmp_path}/landing", target=target)
    assert collect_sorted(report_df.select("feed", "run_id", "n_read")) == [
        ("..", "", 1)
    ]
    assert (
        RawTable(spark, target, "..").latest().count() == 1
        and not Path(target, "data").exists()
    )
    quarantine_df = read_stored_table(
        spark, target, "quarantine/landed_plan_files"
    ).selectExpr("right(file, 9)", "reason")
    malformed = [
        ("right.csv", reason)
        for reason in ("bad_row_id_or_time", *["wrong_number_of_fields"] * 2)
    ]
    assert (
        collect_sorted(quarantine_df) == malformed + [("wrong.csv", "wrong_header")] * 2
    )


def test_tertial_load_overwrites_only_its_own_tertial(spark, tmp_path, target):
    rows = [
        plan_row(1, "april", 4),
        plan_row(2, "may", 5),
        plan_row(3, "july", 7),
        plan_row(4, "august", 8, "n/a"),
    ]
    source = write_source(tmp_path / "source", plan_lines=rows)

    def run_load(run_id: str) -> list[tuple]:
        return collect_sorted(
            tertial_forecast_load(spark, source, target=target, run_id=run_id).select(
                "tertial", "run_id"
            )
        )

    assert run_load("july") == [(2, "july")]
    assert run_load("april") == run_load("may") == [(1, "april"), (2, "july")]
    assert run_load("august") == [(1, "april")]
    with pytest.raises(LookupError, match="october"):
        run_load("october")


def test_status_log_load_is_idempotent(spark, awkward, target):
    status_log_load(spark, awkward, target=target)
    assert_matches_reference_sql(
        status_log_load(spark, awkward, target=target), status_log_load, awkward
    )


def test_quarantines_malformed_status_documents(spark, tmp_path, target):
    # Synthetic documents; only the first is valid.
    valid_doc = '{"poll_id": 1, "job_result": {"dbt_log": [{"msg": ""}]}}'
    malformed_docs = [
        valid_doc[:30],
        '{"poll_id": 2, "job_result": "lost"}',
        '{"job_id": "no poll id"}',
        "<html>",
    ]
    (tmp_path / "documents.json").write_text("\n".join([valid_doc, *malformed_docs]))
    for _ in range(2):
        logs_df = load_status_documents(spark, str(tmp_path / "documents.json"), target)
    assert collect_sorted(logs_df.select("poll_id", "seq", "msg")) == [(1, 0, "")]
    assert_same_rows(
        read_stored_table(spark, target, "quarantine/status_documents"),
        zip(malformed_docs),
    )
