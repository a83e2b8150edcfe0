"""Tests for point-in-time job states and deadlines, and for column pruning in the monitoring jobs."""

from datetime import datetime, timedelta

import pytest

from tallyhall.monitoring.deadlines import poll_deadline
from tallyhall.monitoring.jobs import job_latest_state, load_gate, run_outcome
from tallyhall.monitoring.retries import job_retry_report
from tests.support import final_plan, collect_sorted, write_source

START = datetime(2024, 12, 1, 2)


@pytest.fixture(scope="module")
def night(tmp_path_factory) -> str:
    """Write polls for two loads: one finishes within an hour, the other after its eight-hour timeout."""
    statuses = [
        ("invoicing", 0, None),
        ("invoicing", 1, "done"),
        ("planning", 0, "running"),
        ("planning", 10, "done"),
    ]
    polls = [
        {
            **{
                "poll_id": poll_id,
                "job_id": name,
                "job_name": name,
                "flow": "audit_log",
                "run_id": "night",
            },
            **{"polled_at": START + timedelta(hours=hours), "status": status},
        }
        for poll_id, (name, hours, status) in enumerate(statuses)
    ]
    return write_source(tmp_path_factory.mktemp("night"), job_polls=polls)


@pytest.mark.parametrize(
    "hours, states, outcomes, ready",
    [
        (0, ["running", "running"], ["running", "running"], False),
        (8, ["succeeded", "running"], ["done", "running"], False),
        (9, ["succeeded", "running"], ["done", "timed_out"], False),
        (10, ["succeeded", "succeeded"], ["done", "timed_out"], True),
    ],
)
def test_states_deadlines_and_readiness_respect_as_of_time(
    spark, night, hours, states, outcomes, ready
):
    as_of = START + timedelta(hours=hours)
    actual_df = job_latest_state(spark, night, as_of=as_of).join(
        poll_deadline(spark, night, as_of=as_of), "job_id"
    )
    assert collect_sorted(actual_df.select("job_id", "state", "outcome")) == list(
        zip(["invoicing", "planning"], states, outcomes)
    )
    assert load_gate(spark, night, as_of=as_of).first().ready == ready


@pytest.mark.parametrize(
    "job", [job_latest_state, load_gate, run_outcome, poll_deadline, job_retry_report]
)
def test_monitoring_jobs_prune_log_column(spark, night, job):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(job(session, night))
    assert "status:string" in plan and "dbt_log" not in plan
