"""Streaming refreshes produce the same tables regardless of batching, duplicate input and interruptions."""

import os
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhall.jobs import JOBS
from tallyhall.sources.tables import Table
from tallyhall.streaming.audit import audit_sessions_stream
from tallyhall.streaming.ledger import hot_ledger_details_refresh, period_balance_stream
from tallyhall.streaming.monitors import poll_deadline_stream
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    files_under,
    collect_sorted,
    shuffles_of_writes,
    stopping_at,
    write_source,
)

# Maps each refresh job to the last table it publishes.
RESULT_TABLES = {
    "hot_ledger_details_refresh": "details",
    "hot_vouchers_refresh": "totals",
    "voucher_party_links_refresh": "totals",
    "hot_refresh_stream": "totals",
    "period_balance_stream": "totals",
    "invoice_posting_stream": "matches",
    "audit_sessions_stream": "sessions",
    "failed_login_stream": "alerts",
    "poll_deadline_stream": "outcomes",
    "quality_alerts_stream": "alerts",
}
NIGHTLY_RUN_TIME = datetime(2024, 11, 30, 23, 30)


def test_partitions_without_new_lines_are_not_rewritten(spark, tmp_path, target):
    lines = [
        {"line_id": month, "ledger": "cash", "period_name": f"2024-0{month}"}
        for month in (1, 2)
    ]
    for batch in (lines[:1], lines):
        hot_ledger_details_refresh(
            spark, write_source(tmp_path / "source", ledger_lines=batch), target=target
        )
    parts = Table(spark, f"{target}/hot/ledger_details/details").manifest().parts
    assert [(part.partition, part.version) for part in parts] == [
        ("cash.2024-01", 1),
        ("cash.2024-02", 2),
    ]


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path, target):
    source = write_source(
        tmp_path / "source", ledger_lines=[{"line_id": 1, "ledger": "cash"}]
    )
    hot_ledger_details_refresh(spark, source, target=target)
    existing_files = files_under(source)
    write_source(source, ledger_lines=[{"line_id": 2, "ledger": "cash"}])
    [late_file] = files_under(source).keys() - existing_files.keys()
    os.utime(late_file, (86_400, 86_400))
    assert hot_ledger_details_refresh(spark, source, target=target).count() == 2


def test_refresh_handles_empty_source_directory(spark, tmp_path, target):
    (tmp_path / "ledger_lines.parquet").mkdir()
    assert JOBS["hot_vouchers_refresh"](spark, str(tmp_path), target=target).isEmpty()


def test_inactive_job_times_out_and_late_poll_overrides_timeout(
    spark, tmp_path, target
):
    def ingest_poll_and_get_outcome(
        poll_id: int, job_id: str, hours: int, status: str
    ) -> str:
        poll = {
            "poll_id": poll_id,
            "job_id": job_id,
            "polled_at": NIGHTLY_RUN_TIME + timedelta(hours=hours),
            "status": status,
        }
        source = write_source(
            tmp_path / "source",
            job_polls=[{**poll, "flow": "invoice", "job_name": "build"}],
        )
        return (
            poll_deadline_stream(spark, source, target=target)
            .filter("job_id = 'silent'")
            .first()
            .outcome
        )

    assert ingest_poll_and_get_outcome(1, "silent", 0, "queued") == "running"
    assert ingest_poll_and_get_outcome(2, "other", 4, "queued") == "running"
    assert ingest_poll_and_get_outcome(3, "other", 5, "queued") == "timed_out"
    assert ingest_poll_and_get_outcome(4, "silent", 4, "done") == "done"


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path, target):
    def ingest_events_and_get_sessions(*minute_offsets: int) -> list[tuple]:
        events = [
            {
                "event_id": offset,
                "app": "planning",
                "user_name": "bo",
                "occurred_at": NIGHTLY_RUN_TIME + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]
        source = write_source(tmp_path / "source", audit_events=events)
        return collect_sorted(
            audit_sessions_stream(spark, source, target=target).select(
                "started_at", "n_events"
            )
        )

    assert ingest_events_and_get_sessions(0, 20, 80) == [
        (NIGHTLY_RUN_TIME, 2),
        (NIGHTLY_RUN_TIME + timedelta(minutes=80), 1),
    ]
    assert ingest_events_and_get_sessions(50) == [(NIGHTLY_RUN_TIME, 4)]
    assert ingest_events_and_get_sessions(110) == [(NIGHTLY_RUN_TIME, 5)]


@pytest.mark.parametrize(
    "name", ["hot_ledger_details_refresh", "period_balance_stream"]
)
def test_refresh_with_late_arriving_state_accounts_matches_full_rebuild(
    spark, tmp_path, target, name
):
    voucher = {
        "ledger": "cash",
        "period_name": "2024-01",
        "ledger_date": date(2024, 1, 1),
        "is_voucher": 1,
    }
    lines = [
        {**voucher, "line_id": n, "fk_state_account": pk, "net": 2**n}
        for n, pk in enumerate("abcdb")
    ]

    def refresh_and_verify(new_lines: list[dict] | None, member: str) -> None:
        members = [
            {"pk": member, "segment": "state_account", "code": member, "post": "07"}
        ]
        source = write_source(tmp_path / "source", segment_members=members)
        if new_lines:
            write_source(source, ledger_lines=new_lines)
        assert_same_rows(
            JOBS[name](spark, source, target=target), JOBS[name](spark, source)
        )

    refresh_and_verify(lines[:4], member="a")
    refresh_and_verify(lines, member="b")
    with stopping_at(f"/{RESULT_TABLES[name]}/versions"):
        refresh_and_verify(None, member="c")
    refresh_and_verify(None, member="x")
    source = str(tmp_path / "source")
    assert (
        JOBS[name](spark, source, target=target)
        .filter("post = '07'")
        .groupBy()
        .sum()
        .first()[-1]
        == 1 + 2 + 4 + 16
    )


@pytest.mark.parametrize(
    "name", ["hot_ledger_details_refresh", "period_balance_stream"]
)
def test_stored_rows_reflect_state_account_update_delete_and_reinsert(
    spark, tmp_path, target, name
):
    voucher = {"ledger": "cash", "ledger_date": date(2024, 1, 1), "is_voucher": 1}
    lines = [
        {
            **voucher,
            "line_id": n,
            "fk_state_account": pk,
            "period_name": f"2024-0{month}",
            "net": 2**n,
        }
        for n, (pk, month) in enumerate(["a1", "b1", "b1", "c1", "a2"])
    ]
    source = write_source(tmp_path / "source", ledger_lines=lines)
    [members_file] = files_under(f"{source}/segment_members.parquet")

    def refresh_and_verify(**posts: str) -> None:
        members = [
            {"pk": pk, "segment": "state_account", "code": pk, "post": post}
            for pk, post in posts.items()
        ]
        pq.write_table(
            pa.Table.from_pylist(members, pq.read_schema(members_file)), members_file
        )
        assert_matches_reference_sql(
            JOBS[name](spark, source, target=target), JOBS[name], source
        )

    refresh_and_verify(a="01", b="01", c="02")
    refresh_and_verify(a="01", b="02", c="02")
    with stopping_at("/state_accounts/versions/0000000005"):
        refresh_and_verify(a="01", b="03", c="02")
    refresh_and_verify(a="01", b="02")
    refresh_and_verify(a="01", b="02", c="01")
    assert (
        len(
            [
                path
                for path in files_under(target)
                if path.parent.name.endswith("2024-02")
            ]
        )
        == 1
    )


@pytest.fixture(scope="module")
def large_batch(tmp_path_factory) -> str:
    """Write synthetic ledger lines, skewed so that one period needs two tasks.

    Line IDs are uncorrelated with the period, and duplicates are written separately from their originals.
    """
    rng = random.Random(4)
    voucher = {
        "ledger_date": date(2024, 1, 1),
        "is_voucher": 1,
        "posted_at": NIGHTLY_RUN_TIME,
    }
    choices = {
        "ledger": ["cash"] * 9 + ["accrual"],
        "period_name": ["2024-01"] * 18 + ["2024-02", None],
        "account": ["1", "2", "", None],
        "cost_centre": [*"abcdefgh", None],
        "fk_state_account": [*"abc"],
        "net": [-1, 2, None],
    }
    lines = [
        {
            **voucher,
            "line_id": n,
            **{column: rng.choice(values) for column, values in choices.items()},
        }
        for n in range(70_000)
    ]
    members = [
        {"pk": pk, "segment": "state_account", "code": pk, "post": post}
        for pk, post in ("a1", "b1", "c2")
    ]
    source = write_source(
        tmp_path_factory.mktemp("large_batch"),
        ledger_lines=lines,
        segment_members=members,
    )
    return write_source(source, ledger_lines=lines[::10])


@pytest.fixture(scope="module")
def conflicting(tmp_path_factory) -> str:
    """Write synthetic key violations: distinct lines with a shared or null ID, and a duplicate segment member."""
    voucher = {"ledger": "cash", "ledger_date": date(2024, 1, 1), "is_voucher": 1}
    lines = [
        {
            **voucher,
            "line_id": n,
            "account": account,
            "fk_state_account": pk,
            "net": net,
        }
        for n, account, pk, net in [
            (1, "", "a", 1),
            (1, None, "a", 1),
            (None, "", "a", 2),
            (2, "x", "b", 4),
        ]
    ]
    members = [{"pk": pk, "segment": "state_account", "post": "07"} for pk in "abb"]
    return write_source(
        tmp_path_factory.mktemp("conflicting"),
        ledger_lines=lines * 2,
        segment_members=members,
    )


@pytest.mark.parametrize(
    "name", ["hot_ledger_details_refresh", "period_balance_stream"]
)
def test_new_lines_are_shuffled_once_and_written_to_few_files(
    spark, large_batch, target, name
):
    with shuffles_of_writes(f"/{RESULT_TABLES[name]}/") as shuffles:
        result_df = JOBS[name](spark, large_batch, target=target)
    assert len(shuffles) == 1
    assert (
        len(result_df.inputFiles())
        == len({os.path.dirname(file) for file in result_df.inputFiles()}) + 1
    )
    assert_matches_reference_sql(result_df, JOBS[name], large_batch)


@pytest.mark.parametrize(
    "name", ["hot_ledger_details_refresh", "period_balance_stream"]
)
def test_non_broadcast_member_join_writes_one_file_per_partition(
    spark, monkeypatch, large_batch, target, name
):
    monkeypatch.setattr("tallyhall.operators.joins.file_size", lambda *_: 1 << 30)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS[name](session, large_batch, target=target)
    assert len(result_df.inputFiles()) == len(
        {os.path.dirname(file) for file in result_df.inputFiles()}
    )
    assert_matches_reference_sql(result_df, JOBS[name], large_batch)


def test_details_drop_only_exact_duplicates_within_batch(spark, conflicting, target):
    details_df = hot_ledger_details_refresh(spark, conflicting, target=target).select(
        "line_id", "account", "net"
    )
    assert_same_rows(
        details_df, [(1, "", 1), (1, None, 1), (None, "", 2), (2, "x", 4), (2, "x", 4)]
    )


def test_balances_drop_only_exact_duplicates_within_batch(spark, conflicting, target):
    balances_df = period_balance_stream(spark, conflicting, target=target).select(
        "account", "n_lines", "sum_net"
    )
    assert_same_rows(balances_df, [("", 2, 3), (None, 1, 1), ("x", 2, 8)])


def test_skewed_balance_key_is_aggregated_separately_into_one_row(
    spark, monkeypatch, tmp_path, target
):
    monkeypatch.setattr("tallyhall.operators.slices.MIN_SLICE_ROWS", 50)
    voucher = {
        "ledger": "cash",
        "period_name": "2024-01",
        "ledger_date": date(2024, 1, 1),
        "is_voucher": 1,
    }
    lines = [
        {
            **voucher,
            "line_id": n,
            "account": str(n % 90) if n % 3 else None,
            "fk_state_account": pk,
            "net": n,
        }
        for n, pk in enumerate("abcd" * 150)
    ]
    members = [
        {"pk": pk, "segment": "state_account", "post": post}
        for pk, post in ("a1", "b1", ("c", None))
    ]
    source = write_source(
        tmp_path / "source", segment_members=members, ledger_lines=lines[:300] * 2
    )
    with shuffles_of_writes("/totals/") as shuffles:
        assert_matches_reference_sql(
            period_balance_stream(spark, source, target=target),
            period_balance_stream,
            source,
        )
    assert "hashpartitioning" in shuffles
    write_source(source, ledger_lines=lines * 2)
    assert_matches_reference_sql(
        period_balance_stream(spark, source, target=target),
        period_balance_stream,
        source,
    )


def test_deduplication_state_stores_only_line_ids(spark, awkward, target):
    JOBS["hot_vouchers_refresh"](spark, awkward, target=target)
    assert Table(spark, f"{target}/hot/vouchers/seen_lines").read().columns == [
        "line_id"
    ]


def test_late_event_rewrites_only_one_sessions_partition(spark, tmp_path, target):
    events = [
        {
            "event_id": user * 12 + month,
            "app": "a",
            "user_name": f"u{user}",
            "occurred_at": datetime(2024, month, 9),
        }
        for user in range(12)
        for month in range(1, 7)
    ]
    for batch in (events, [{**events[2], "event_id": -1}]):
        source = write_source(tmp_path / "source", audit_events=batch)
        assert_matches_reference_sql(
            audit_sessions_stream(spark, source, target=target),
            audit_sessions_stream,
            source,
        )
    versions = [
        part.version
        for part in Table(spark, f"{target}/hot/audit_sessions/sessions")
        .manifest()
        .parts
    ]
    assert versions.count(2) == 1 and versions.count(1) > 30


def test_session_extending_into_unchanged_month_retains_its_events(
    spark, tmp_path, target
):
    for offsets in ([*range(-300, 300, 25), 400], [-320], [290]):
        times = [NIGHTLY_RUN_TIME + timedelta(minutes=offset) for offset in offsets]
        events = [
            {"event_id": n, "app": "a", "user_name": "bo", "occurred_at": ts}
            for n, ts in zip(offsets, times)
        ]
        source = write_source(tmp_path / "source", audit_events=events)
        assert_matches_reference_sql(
            audit_sessions_stream(spark, source, target=target),
            audit_sessions_stream,
            source,
        )
