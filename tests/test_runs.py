"""Tests for step ordering, failure handling and recovery in the nightly pipelines."""

import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhall.plans.access_control import access_control_run
from tallyhall.plans.account_model import account_model_run
from tallyhall.plans.accounting import accounting_nightly_run
from tallyhall.plans.audit_log import audit_log_run
from tallyhall.plans.estate import (
    property_feed_load,
    property_nightly_run,
    staffing_run,
)
from tallyhall.plans.invoices import invoice_nightly_run
from tallyhall.plans.purchasing import purchasing_run
from tallyhall.plans.reporting import reporting_run
from tallyhall.quality.freshness import StaleSourceError
from tallyhall.quality.suites import DataTestError
from tallyhall.structures.history import member_snapshot_merge
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_matches_reference_sql,
    assert_same_rows,
    files_under,
    finished_steps,
    collect_sorted,
    stopping_at,
    read_stored_table,
    write_source,
)


@pytest.mark.parametrize(
    "job, journal, failing, independent",
    [
        (accounting_nightly_run, "accounting", "raw/forecast", "raw/budget"),
        (property_nightly_run, "property", "raw/area", "raw/building"),
        (staffing_run, "staffing", "raw/structure", "raw/staff"),
        (audit_log_run, "audit_log", "raw/audit_invoicing", "raw/audit_planning"),
    ],
)
def test_failed_load_blocks_build_and_retry_skips_completed_loads(
    spark, awkward, target, job, journal, failing, independent
):
    with stopping_at(failing):
        job(spark, awkward, target=target, run_id="night")
    raw_files = files_under(f"{target}/{independent}")
    assert raw_files and not Path(target, "marts").exists()
    assert "success" not in finished_steps(target, journal, "night")

    assert_matches_reference_sql(
        job(spark, awkward, target=target, run_id="night"), job, awkward
    )
    assert files_under(f"{target}/{independent}") == raw_files
    assert list(finished_steps(target, journal, "night"))[-1] == "success"
    assert collect_sorted(
        read_stored_table(spark, target, "meta/test_results")
        .select("run_id")
        .distinct()
    ) == [("night",)]


def test_invoice_run_resumes_from_failed_step(spark, awkward, target):
    with stopping_at("raw/order_headers"):
        invoice_nightly_run(spark, awkward, target=target, run_id="night")
    load_steps = [
        "start",
        "load_invoices",
        "load_queue_steps",
        "load_order_headers",
        "load_order_lines",
    ]
    assert list(finished_steps(target, "invoices", "night")) == load_steps[:3]
    invoice_nightly_run(spark, awkward, target=target, run_id="night")
    steps = finished_steps(target, "invoices", "night")
    assert list(steps) == [
        *load_steps,
        "freshness",
        "build",
        "summary",
        "alerts",
        "report",
        "success",
    ]
    assert "key_unique" in steps["summary"]["tests"]["pass"]


def test_stale_source_blocks_build_when_configured(spark, empty, target):
    with pytest.raises(StaleSourceError):
        audit_log_run(spark, empty, target=target, stop_if_stale=True)
    assert (
        read_stored_table(spark, target, "meta/freshness").count() == 2
        and not Path(target, "marts").exists()
    )


def test_invoice_run_handles_out_of_order_versions_and_purchase_orders(
    spark, tmp_path, awkward, target
):
    tables = generate_edge_case_tables(seed=1)
    versions = sorted(tables["invoice_versions"], key=lambda row: -row["version_no"])
    orders = tables["purchase_orders"]
    newer_source = write_source(
        tmp_path / "1", invoice_versions=versions[:-20], purchase_orders=orders[:3]
    )
    invoice_nightly_run(spark, newer_source, target=target)
    with stopping_at("marts/invoices"):
        invoice_nightly_run(
            spark,
            write_source(tmp_path / "2", invoice_versions=versions[-20:]),
            target=target,
        )
    result_df = invoice_nightly_run(
        spark, write_source(tmp_path / "3", purchase_orders=orders), target=target
    )
    assert_matches_reference_sql(result_df, invoice_nightly_run, awkward)


def test_audit_events_are_processed_exactly_once_across_runs(
    spark, tmp_path, awkward, target
):
    cutoff = datetime(2024, 12, 31)
    first_batch = [
        row
        for row in generate_edge_case_tables(seed=1)["audit_events"]
        if row["loaded_at"] <= cutoff
    ]
    audit_log_run(
        spark,
        write_source(tmp_path / "earlier", audit_events=first_batch),
        target=target,
    )
    with stopping_at("marts/audit_events"):
        audit_log_run(spark, awkward, target=target, run_id="second")
    events_df = audit_log_run(spark, awkward, target=target, run_id="second")
    assert_matches_reference_sql(events_df, audit_log_run, awkward)
    quarantine_df = read_stored_table(spark, target, "quarantine/audit_events")
    processed_ids_df = events_df.select("event_id").union(
        quarantine_df.select("event_id")
    )
    assert_same_rows(
        processed_ids_df,
        query_duckdb(awkward, "select distinct event_id from audit_events"),
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "no_time",
        "after_its_load",
        "no_type",
        "no_user",
    }


def test_property_feed_loads_independently(spark, awkward, target):
    assert not property_feed_load(
        spark, awkward, target=target, run_id="night", feed="lease"
    ).isEmpty()
    assert list(finished_steps(target, "property", "night")) == ["start", "load_lease"]
    reasons = {
        row.reason
        for row in read_stored_table(spark, target, "quarantine/lease").collect()
    }
    assert (
        {"not_a_json_object", "no_id"}
        <= reasons
        <= {"not_a_json_object", "no_id", "no_payload"}
    )


def test_failed_snapshot_blocks_build_and_rerun_is_idempotent(spark, awkward, target):
    with stopping_at("snapshots"):
        account_model_run(spark, awkward, target=target)
    assert not Path(target, "marts").exists()
    first_run_df = account_model_run(spark, awkward, target=target)
    snapshot_files = files_under(f"{target}/snapshots")
    assert_same_rows(account_model_run(spark, awkward, target=target), first_run_df)
    assert files_under(f"{target}/snapshots") == snapshot_files


def test_preproduction_is_written_only_after_production_succeeds(
    spark, awkward, tmp_path, target
):
    preproduction_target = str(tmp_path / "preproduction")
    settings = {
        "target": target,
        "preproduction_target": preproduction_target,
        "run_id": "day",
    }
    with stopping_at("test_results"):
        reporting_run(spark, awkward, **settings)
    assert not Path(preproduction_target).exists()
    result_df = reporting_run(spark, awkward, **settings)
    assert_same_rows(
        read_stored_table(
            spark, preproduction_target, "marts/possible_account_strings"
        ),
        result_df,
    )


def test_purchasing_rerun_overwrites_table_and_updates_quality_report(
    spark, awkward, sample, target
):
    purchasing_run(spark, sample, target=target, run_id="monday")
    assert_matches_reference_sql(
        purchasing_run(spark, awkward, target=target, run_id="tuesday"),
        purchasing_run,
        awkward,
    )
    assert collect_sorted(
        read_stored_table(spark, target, "marts/order_lines")
        .select("run_id")
        .distinct()
    ) == [("tuesday",)]
    report_df = read_stored_table(spark, target, "meta/quality_report")
    assert collect_sorted(
        report_df.select("table_name", "n_tests", "n_runs", "last_status")
    ) == [("order_lines", 3, 2, "warn")]


@pytest.mark.parametrize(
    "job, table",
    [
        (purchasing_run, "order_lines"),
        (reporting_run, "possible_account_strings"),
        (accounting_nightly_run, "actuals_and_plans"),
        (staffing_run, "staffing"),
        (property_nightly_run, "buildings"),
        (access_control_run, "cost_centre_access"),
        (invoice_nightly_run, "invoices"),
    ],
)
def test_failed_check_or_interrupted_run_keeps_previous_table_version(
    spark, empty, awkward, target, job, table
):
    job(spark, empty, target=target)
    failure = {
        "table_name": table,
        "test_name": "key_unique",
        "status": "fail",
        "failures": 1,
    }
    with patch(
        "tallyhall.quality.suites.run_checks", return_value=[failure]
    ), pytest.raises(DataTestError):
        job(spark, awkward, target=target, run_id="night")
    with stopping_at("test_results"):
        job(spark, awkward, target=target, run_id="night")
    assert read_stored_table(spark, target, f"marts/{table}").isEmpty()
    assert_matches_reference_sql(
        job(spark, awkward, target=target, run_id="night"), job, awkward
    )


@pytest.mark.parametrize(
    "job, table, raw",
    [
        (audit_log_run, "audit_events", "raw/audit_invoicing"),
        (invoice_nightly_run, "invoice_versions", "raw/invoices"),
        (staffing_run, "structure_extracts", "raw/structure"),
        (accounting_nightly_run, "plan_lines", "raw/budget"),
        (property_nightly_run, "landed_records", "raw/area"),
    ],
)
def test_incremental_run_loads_only_new_files_regardless_of_mtime(
    spark, tmp_path, target, job, table, raw
):
    tables = generate_edge_case_tables(seed=1)
    rows = sorted(tables[table], key=lambda row: row.get("loaded_at", 0))
    source = write_source(tmp_path / "source", **{**tables, table: rows[:-30]})
    job(spark, source, target=target)
    raw_files = files_under(f"{target}/{raw}/data")
    source_files = files_under(source)
    job(spark, source, target=target)
    assert files_under(f"{target}/{raw}/data") == raw_files

    [late_file] = (
        files_under(write_source(source, **{table: rows[-30:]})).keys()
        - source_files.keys()
    )
    os.utime(late_file, (86_400, 86_400))
    n_before = read_stored_table(spark, target, raw).count()
    assert_matches_reference_sql(job(spark, source, target=target), job, source)
    assert n_before < read_stored_table(spark, target, raw).count() <= n_before + 30


@pytest.mark.parametrize("job", [member_snapshot_merge, account_model_run])
@pytest.mark.parametrize(
    "comes_late",
    [
        lambda row: row["extract_date"].month == 12,
        lambda row: row["extract_date"].month == 1 and row["member_id"] < 9,
    ],
    ids=["whole extracts", "part of an extract"],
)
def test_history_with_late_arriving_rows_matches_full_rebuild(
    spark, tmp_path, awkward, target, job, comes_late
):
    extracts = generate_edge_case_tables(seed=1)["structure_extracts"]
    for is_late in (False, True):
        batch = [row for row in extracts if comes_late(row) == is_late]
        result_df = job(
            spark,
            write_source(tmp_path / "source", structure_extracts=batch),
            target=target,
        )
    assert_same_rows(result_df, job(spark, awkward, target=f"{target}-fresh"))
    assert_same_rows(
        *(
            read_stored_table(spark, target_dir, "snapshots/member_history")
            for target_dir in (target, f"{target}-fresh")
        )
    )
