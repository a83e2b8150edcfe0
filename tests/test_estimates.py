"""Test that approximate results are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhall.audit.activity import estimate_active_users, active_users_approx
from tallyhall.ledger.volumes import PROFILED_COLUMNS, ledger_profile_approx
from tallyhall.monitoring.deadlines import job_duration_quantiles
from tallyhall.quality.freshness import load_delay_quantiles
from tests.support import query_duckdb, collect_sorted


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantiles(actual_df, groups, tolerance):
    """Check quantiles within a rank tolerance. Each row of `groups` holds two key columns and the sorted values."""
    for row, (*key, values) in zip(
        collect_sorted(actual_df), collect_sorted(groups), strict=True
    ):
        assert row[:4] == (*key, len(values), values[-1])
        for probability, value in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert value in values
            assert bisect_right(values, value) >= (probability - tolerance) * len(
                values
            )
            assert bisect_left(values, value) <= (probability + tolerance) * len(values)


def test_ledger_profile(spark, source):
    exact_sql = " union all ".join(
        f"""select ledger, period_name, '{name}', count(*), count(*) - count({name}), count(distinct {name})
        from ledger_lines group by ledger, period_name"""
        for name in PROFILED_COLUMNS
    )
    expected = [
        (*row, close_to(n_distinct))
        for *row, n_distinct in collect_sorted(query_duckdb(source, exact_sql))
    ]
    assert collect_sorted(ledger_profile_approx(spark, source)) == expected


def test_active_users(spark, source):
    exact_sql = """
        with visits as (
            select distinct app, occurred_at::date as day, lower(trim(user_name, ' ')) as name from audit_events
            where day is not null and name != '' and event_type is distinct from 'login_failed')
        select app, day, count(*), (
            select count(distinct name) from visits v where v.app = d.app and d.day - v.day between 0 and 29)
        from visits d group by app, day"""
    expected = [
        (app, day, *map(close_to, counts))
        for app, day, *counts in collect_sorted(query_duckdb(source, exact_sql))
    ]
    assert collect_sorted(active_users_approx(spark, source)) == expected


def test_active_users_above_sketch_exact_count_threshold(spark):
    events_df = spark.range(300_000).selectExpr(
        "'planning' as app",
        "'view' as event_type",
        "string(id) as user_name",
        "timestamp_ntz '2024-01-01' + make_dt_interval(array(0, 29, 30)[int(id % 3)]) as occurred_at",
    )
    expected = [
        (close_to(100_000), close_to(rolling_count))
        for rolling_count in (100_000, 200_000, 200_000)
    ]
    assert [
        row[2:] for row in collect_sorted(estimate_active_users(events_df))
    ] == expected


def test_job_durations(spark, source):
    exact_sql = """
        select flow, job_name, list(seconds order by seconds) from (
            select first(flow order by polled_at, poll_id) as flow,
                first(job_name order by polled_at, poll_id) as job_name,
                (min(us) filter (status in ('done', 'error')) - min(us)) / 1e6 as seconds
            from (select *, epoch_us(polled_at) as us from job_polls) group by job_id)
        where seconds is not null group by all"""
    assert_quantiles(
        job_duration_quantiles(spark, source), query_duckdb(source, exact_sql), 0.005
    )


def test_load_delays(spark, source):
    exact_sql = """
        select name, date_trunc('month', loaded_at)::date,
            list_sort(list((epoch_us(loaded_at) - epoch_us(happened)) / 1e6))
        from (
            select 'ledger_lines' as name, posted_at as happened, loaded_at from ledger_lines
            union all select 'invoice_versions', changed_at, loaded_at from invoice_versions
            union all select 'audit_events', occurred_at, loaded_at from audit_events)
        where happened is not null group by all"""
    assert_quantiles(
        load_delay_quantiles(spark, source), query_duckdb(source, exact_sql), 0.002
    )
