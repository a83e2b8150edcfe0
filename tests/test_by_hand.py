"""Test reports on small inputs against manually calculated results. All names are fictional."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhall.jobs import JOBS
from tests.support import assert_same_rows, write_source

NOON = datetime(2024, 6, 3, 12)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_source(tmp_path / job, **tables)
    )


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def make_landed_records(*records: tuple[str, dict | str]) -> list[dict]:
    rows = [
        (feed, payload if isinstance(payload, str) else json.dumps(payload))
        for feed, payload in records
    ]
    return table(
        "record_id feed payload",
        *((n, *row) for n, row in enumerate(rows)),
        run_id="r",
        landed_at=NOON,
    )


def test_trial_balance_carries_forward_inactive_accounts(report):
    lines = table(
        "line_id account period_name net",
        *[
            (1, "1", "2023-11", 100),
            (2, "1", "2024-02", -30),
            (3, "4", "2023-11", 5),
            (4, "3", "2023-13", -7),
        ],
        *[(5, "2", "2023-10", 9), (6, "2", "2023-12", -9), (7, "1", "soon", 1)],
        ledger="cash",
        is_voucher=1,
    )
    expected = [
        ("1", "2023-11", 0, 100, 0, 100),
        *(
            ("1", period, 100, 0, 0, 100)
            for period in ("2023-12", "2023-13", "2024-01")
        ),
        *[("1", "2024-02", 100, 0, 30, 70), ("1", None, 70, 1, 0, 71)],
        *[
            ("2", "2023-10", 0, 9, 0, 9),
            ("2", "2023-11", 9, 0, 0, 9),
            ("2", "2023-12", 9, 0, 9, 0),
        ],
        ("3", "2023-13", 0, 0, 7, -7),
        *[
            ("4", "2023-11", 0, 5, 0, 5),
            ("4", "2023-12", 5, 0, 0, 5),
            ("4", "2023-13", 5, 0, 0, 5),
        ],
    ]
    assert_same_rows(
        report("trial_balance", ledger_lines=lines).drop("ledger"), expected
    )


def organisation() -> dict[str, list[dict]]:
    """Return tables for the hierarchy Top > North > Depot and Top > South. Depot was under South until 31 May."""
    units = [(1, "Top", None), (2, "North", 1), (4, "South", 1)]
    extracts = [(date(2024, 1, 31), *unit) for unit in [*units, (3, "Depot", 4)]]
    extracts += [(date(2024, 5, 31), *unit) for unit in [*units, (3, "Depot", 2)]]
    cost_centres = [(code, code, level) for code, level in zip("tndsx", "AAABB")]
    member_defaults = {
        "segment": "cost_centre",
        "yr": 2024,
        "is_latest_valid": 1,
        "is_sum_level": 0,
    }
    return {
        "structure_extracts": table(
            "extract_date member_id code parent_id", *extracts, value_set="org_unit"
        ),
        "segment_members": table(
            "pk code cost_level_2", *cost_centres, **member_defaults
        ),
        "unit_cost_centres": table(
            "unit cost_centre",
            *zip(["Top", "North", "Depot", "South", "Depot"], "tnds?"),
        ),
    }


def test_grant_applies_only_to_its_scope_and_descendants(report):
    assignments = table(
        "assignment_id user_name role unit cost_centre valid_to",
        (1, " ÅSE", "reader", "North", None, None),
        (2, "åse", "controller", "Depot", "d", date(2024, 12, 31)),
        (3, "åse", "approver", "Top", None, date(2024, 12, 30)),
        (4, "bo", "approver", None, "B", None),
        (5, "bo", "auditor", "Top", None, None),
    )
    events = table(
        "user_name event_type occurred_at",
        ("Åse", "login", NOON),
        ("bo", "export", NOON),
    )
    access_df = report(
        "access_control_run",
        role_assignments=assignments * 2,
        audit_events=events,
        **organisation(),
    )
    expected = [("åse", "n", "reader", 1, NOON), ("åse", "d", "controller", 2, NOON)]
    assert_same_rows(
        access_df, expected + [("bo", centre, "approver", 1, None) for centre in "sx"]
    )


def test_approval_check_uses_hierarchy_and_limit_as_of_approval_date(report):
    assignments = table(
        "assignment_id user_name role unit cost_centre approval_limit",
        *[
            (1, "bo", "approver", "North", None, 100),
            (2, "bo", "controller", None, "x", None),
        ],
        (3, "li", "reader", "Top", None, None),
        valid_from=date(2024, 3, 1),
    )
    cases = [
        ("Bo ", "d", 100, NOON, "authorised"),
        ("bo", "d", -101, NOON, "over_limit"),
        ("bo", "d", None, NOON, "authorised"),
        ("bo", "d", 1, datetime(2024, 5, 30), "out_of_scope"),
        ("bo", "t", 1, NOON, "out_of_scope"),
        ("bo", "x", 10**9, NOON, "authorised"),
        ("bo", "x", 1, datetime(2025, 1, 1), "out_of_scope"),
        ("bo", "n", 1, datetime(2024, 2, 29), "no_role"),
        ("li", "n", 1, NOON, "no_role"),
    ]
    rows = ((invoice_id, *case[:-1]) for invoice_id, case in enumerate(cases))
    versions = table(
        "invoice_id handled_by cost_centre amount changed_at",
        *rows,
        version_no=1,
        status="approved",
    )
    tables = {
        "invoice_versions": versions,
        "role_assignments": assignments,
        **organisation(),
    }
    outcomes_df = report("approval_authority_check", **tables)
    assert_same_rows(
        outcomes_df.select("invoice_id", "outcome"),
        enumerate(case[-1] for case in cases),
    )


def test_access_review(report):
    cases = [
        ("bo", "reader", "North", None, None),
        ("BO", "reader", "North", None, "duplicate"),
        ("bo", "reader", "Gone", "B", None),
        ("bo", "reader", "Gone", "?", "no_scope"),
        ("bo", None, "Top", None, "unknown_role"),
        (" ", "reader", "Top", None, "no_user"),
        ("li", "reader", "Top", None, "dormant"),
        ("mo", "reader", "Top", None, "never_logged_in"),
    ]
    assignments = table(
        "assignment_id user_name role unit cost_centre",
        *((n, *c[:-1]) for n, c in enumerate(cases)),
    )
    logins = [
        ("bo", datetime(2024, 12, 1)),
        ("li", datetime(2024, 11, 30, 23)),
        ("mo", datetime(2025, 1, 1)),
    ]
    events = table("user_name occurred_at", *logins, event_type="login")
    review_df = report(
        "access_review",
        role_assignments=assignments * 2,
        audit_events=events,
        **organisation(),
    )
    assert_same_rows(
        review_df.select("assignment_id", "finding"),
        [(n, c[-1]) for n, c in enumerate(cases) if c[-1]],
    )


def test_approver_coverage(report):
    limits = [(1, "bo", "North", 100), (2, "li", "Depot", None), (3, "bo", "North", 50)]
    invoices = [
        (1, "n", 100, "coded"),
        (2, "n", -101, "coded"),
        (3, "d", 999, "on_hold"),
        (4, "s", 5, "received"),
    ]
    coverage_df = report(
        "approver_coverage",
        role_assignments=table(
            "assignment_id user_name unit approval_limit", *limits, role="approver"
        ),
        invoice_versions=table(
            "invoice_id cost_centre amount status",
            *invoices,
            (5, "t", 1, "paid"),
            changed_at=NOON,
        ),
        **organisation(),
    )
    expected = [
        ("n", 1, 100, 2, 1, -101),
        ("d", 2, None, 1, 0, 0),
        ("s", 0, None, 1, 1, 5),
    ]
    assert_same_rows(
        coverage_df, expected + [(centre, 0, None, 0, 0, 0) for centre in "tx"]
    )


def test_late_postings(report):
    lines = table(
        "line_id period_name posted_at net",
        *[
            (1, "2024-02", datetime(2024, 3, 10, 23), 1),
            (2, "2024-02", datetime(2024, 3, 11), 2),
        ],
        *[
            (3, "2024-02", datetime(2024, 3, 15), -4),
            (4, "2023-13", datetime(2024, 1, 10), 8),
            (5, "soon", NOON, 16),
        ],
        ledger="cash",
        is_voucher=1,
    )
    expected = [("cash", "2024-02", 3, 2, 2, 4, 5), ("cash", "2023-13", 1, 0, 0, 0, 0)]
    assert_same_rows(report("late_postings", ledger_lines=lines * 2), expected)


def test_supplier_spend_classes(report):
    invoices = [
        (7, 90, "paid"),
        (7, -20, "approved"),
        (5, 10, "paid"),
        (6, 10, "paid"),
        (4, 5, "paid"),
        (3, 5, "paid"),
    ]
    rows = (
        (i, *invoice)
        for i, invoice in enumerate([*invoices, (2, 500, "rejected"), (1, -3, "paid")])
    )
    versions = table(
        "invoice_id supplier_id amount status", *rows, invoice_date=NOON.date()
    )
    expected = [
        (7, 2, 70, 1, 0.7, "A"),
        (5, 1, 10, 2, 0.8, "A"),
        (6, 1, 10, 3, 0.9, "B"),
        (3, 1, 5, 4, 0.95, "B"),
    ]
    ranked_df = report("supplier_spend_classes", invoice_versions=versions)
    assert_same_rows(ranked_df.drop("yr"), [*expected, (4, 1, 5, 5, 1.0, "C")])


def test_lease_expiry_schedule(report):
    lease = {"cost_centre": "c", "m2": 10, "starts": "2020-01-01"}
    ends = {"a": "2025-04-01", "b": "2025-06-30", "open": None, "over": "2024-12-30"}
    records = make_landed_records(
        *(
            ("lease", {**lease, "id": name, "ends": end_date})
            for name, end_date in ends.items()
        ),
        *(
            (
                "lease_item",
                {
                    **lease,
                    "id": name,
                    "lease": "a",
                    "annual_amount": 7,
                    "ends": ends[name],
                },
            )
            for name in ends
        ),
    )
    expected = [("c", False, date(2025, 4, 1), 2, 20, 21), ("c", False, None, 1, 10, 0)]
    assert_same_rows(report("lease_expiry_schedule", landed_records=records), expected)


def test_posting_validity(report):
    members = table(
        "segment",
        *zip(["cost_centre", "product", "task", "common"]),
        code="0",
        yr=2024,
        is_bookable=1,
    )
    members += table(
        "segment code bookable_to",
        ("account", "a", date(2024, 6, 30)),
        yr=2024,
        is_bookable=1,
    )
    last_day = date(2024, 6, 30)
    day_after = date(2024, 7, 1)
    lines = table(
        "line_id account ledger_date",
        *[
            (1, "a", last_day),
            (2, "a", day_after),
            (3, "a", None),
            (4, "A", last_day),
            (5, None, last_day),
        ],
        **dict.fromkeys(["cost_centre", "product", "task", "common"], "0"),
    )
    violations_df = report(
        "posting_validity", ledger_lines=lines * 2, segment_members=members * 2
    ).drop("ledger_date")
    expected = [
        (2, "account", "a", "not_bookable"),
        (4, "account", "A", "unknown"),
        (5, "account", None, "missing"),
    ]
    assert_same_rows(violations_df, expected)


def test_duplicate_invoices(report):
    versions = table(
        "invoice_id version_no invoice_no invoice_date amount status",
        (1, 1, "f-17", None, 50, "paid"),
        (2, 1, "F 17", date(2024, 1, 1), 50, "rejected"),
        (3, 1, "F17", date(2024, 2, 1), 50, "paid"),
        *[(4, 1, "F17", None, 50, "received"), (4, 2, "F17", None, 51, "paid")],
        supplier_id=9,
    )
    expected = [(1, 2, 9, "F17", 50, True), (3, 2, 9, "F17", 50, False)]
    assert_same_rows(report("duplicate_invoices", invoice_versions=versions), expected)


def test_invoice_order_match(report):
    lines = [{"quantity": 2, "unit_price": 50}, {"quantity": None, "unit_price": 7}]
    orders = table("po_id", *zip([1, 1, 2, 3, 4]), supplier_id=9, po_lines=lines)
    versions = table(
        "invoice_id po_id supplier_id amount status",
        *[
            (1, 1, 9, 60, "paid"),
            (2, 1, 8, 40, None),
            (3, 2, 9, 101, "coded"),
            (4, 3, None, 99, "coded"),
        ],
        *[(5, 4, 9, 100, "rejected"), (6, 5, 9, 10, "paid"), (7, None, 9, 10, "paid")],
        version_no=1,
    )
    expected = [
        *[
            (1, 100, 100, 2, 1, "matched"),
            (2, 100, 101, 1, 0, "over"),
            (3, 100, 99, 1, 0, "under"),
        ],
        *[(4, 100, 0, 0, 0, "not_invoiced"), (5, None, 10, 1, 0, "unknown_order")],
    ]
    assert_same_rows(
        report(
            "invoice_order_match", invoice_versions=versions, purchase_orders=orders
        ),
        expected,
    )


def test_invoice_ledger_reconciliation(report):
    invoices = [(1, "paid", 10), (2, "paid", 10), (3, "coded", 10), (4, "paid", None)]
    postings = [
        (1, 1, "accrual"),
        (2, 1, "cash"),
        (3, 2, "accrual"),
        (4, 3, "accrual"),
        (5, 5, "cash"),
    ]
    reconciled_df = report(
        "invoice_ledger_reconciliation",
        invoice_versions=table("invoice_id status amount", *invoices, version_no=1),
        ledger_lines=table("line_id invoice_id ledger", *postings, net=10) * 2,
    )
    expected = [
        *[
            (1, "paid", 10, 10, 10, "reconciled"),
            (2, "paid", 10, 10, 0, "payment_differs"),
        ],
        *[
            (3, "coded", 10, 10, 0, "booking_differs"),
            (4, "paid", None, 0, 0, "no_amount"),
        ],
        (5, None, None, 0, 10, "unknown_invoice"),
    ]
    assert_same_rows(reconciled_df, expected)


def test_open_payables_and_self_approval(report):
    versions = table(
        "invoice_id version_no status handled_by due_date amount changed_at",
        *[
            (1, 1, "coded", "Bo", date(2024, 12, 31), 1, NOON),
            (1, 2, "approved", "bo ", date(2024, 12, 31), 1, NOON),
        ],
        *[
            (2, 1, "coded", "bo", date(2024, 12, 1), 2, NOON),
            (2, 2, "approved", "li", date(2024, 12, 1), 2, NOON),
        ],
        *[
            (3, 1, "coded", "", date(2024, 11, 30), 4, NOON),
            (3, 2, "paid", "", None, 4, datetime(2025, 1, 1)),
        ],
        *[
            (4, 1, None, None, date(2024, 10, 1), 8, NOON),
            (5, 1, "on_hold", None, None, 16, NOON),
        ],
        (6, 1, "paid", "bo", None, 32, NOON),
        supplier_id=9,
    )
    assert_same_rows(
        report("open_payables_ageing", invoice_versions=versions),
        [(9, 5, 31, 1, 2, 4, 8, 16)],
    )
    assert_same_rows(
        report("self_approved_invoices", invoice_versions=versions),
        [(1, "bo", NOON, 1)],
    )


def test_lease_monthly_rent(report):
    rent_period = {"starts": "2024-04-21", "ends": "2024-06-15"}
    records = make_landed_records(
        ("lease", {"id": "main", "cost_centre": "c"}),
        ("lease", {"id": "sub", "cost_centre": "c", "parent": "main"}),
        (
            "lease_item",
            {"id": "1", "lease": "main", "annual_amount": 3600, **rent_period},
        ),
        (
            "lease_item",
            {"id": "2", "lease": "sub", "annual_amount": 120, "starts": "2035-12-01"},
        ),
    )
    months = [
        (date(2024, 4, 1), 100.0, 0.0),
        (date(2024, 5, 1), 300.0, 0.0),
        (date(2024, 6, 1), 150.0, 0.0),
    ]
    expected = [
        ("c", month, 1, *rents)
        for month, *rents in [*months, (date(2035, 12, 1), 0.0, 10.0)]
    ]
    assert_same_rows(report("lease_monthly_rent", landed_records=records), expected)


def test_rent_area_breakdown_preserves_decimal_precision(report):
    records = make_landed_records(
        *(("building", {"id": name}) for name in "AB"),
        *(
            ("area", {"id": use, "building": "A", "usage": use, "m2": m2})
            for use, m2 in [("desk", 30), ("hall", 10)]
        ),
        ("lease", {"id": "L", "building": "A", "starts": "2024-01-01"}),
        (
            "lease_item",
            {
                "id": "1",
                "lease": "L",
                "article": "heat",
                "annual_amount": 100,
                "starts": "2024-12-31",
            },
        ),
        (
            "lease_item",
            {
                "id": "2",
                "lease": "L",
                "article": "heat",
                "annual_amount": 900,
                "starts": "2025-01-01",
            },
        ),
        (
            "area",
            '{"id": "1", "building": "B", "usage": "a", "m2": 1234567890123456.78}',
        ),
        (
            "area",
            '{"id": "2", "building": "B", "usage": "b", "m2": 7, "m2": 1.00499999999999999}',
        ),
        (
            "area",
            '{"id": "3", "building": "B", "usage": "c", "m2": 100000000000000000000000000000.005}',
        ),
        (
            "area",
            '{"id": "4444444444444444", "building": "B", "usage": "d", "m2": "1,5"}',
        ),
        ("area", '{"id": "5", "building": "B", "usage": "e", "m2": 2e23}'),
    )
    breakdown_df = report("building_rent_area_breakdown", landed_records=records)
    expected = [
        ("area", "desk", 1, 30, 0.75),
        ("area", "hall", 1, 10, 0.25),
        ("main_rent", "heat", 1, 100, 2.5),
    ]
    assert_same_rows(
        breakdown_df.filter("building_id = 'A'").drop("building_id"), expected
    )
    totals = map(
        Decimal,
        [
            "1234567890123456.78",
            "1.00",
            "100000000000000000000000000000.01",
            "0",
            "2e23",
        ],
    )
    assert_same_rows(
        breakdown_df.filter("building_id = 'B'").select("category", "total"),
        zip("abcde", totals),
    )


def test_feed_schema_drift(report):
    records = make_landed_records(
        ("scan_reply", {"checks": 1, "host": "h"}),
        ("scan_reply", {"checks": None}),
        ("scan_reply", "{"),
    )
    expected = [
        ("checks", 2, 2, "expected"),
        ("defaultDataSource", 2, 0, "absent"),
        ("host", 2, 1, "undeclared"),
    ]
    assert_same_rows(
        report("feed_schema_drift", landed_records=records).drop("feed", "run_id"),
        expected,
    )


def test_detects_changes_between_consecutive_forecasts(report):
    columns = "row_id account amount"
    defaults = {"feed": "forecast", "period_name": "2024-01"}
    before = table(
        columns,
        (1, "same", "1"),
        (2, "more", "2"),
        (3, "gone", "3"),
        (4, "padded", "4"),
        run_id="z",
    )
    after = table(
        columns,
        (5, "same", "1"),
        (6, "more", "9"),
        (7, "more", "5"),
        (8, "new", "6"),
        (9, "padded", " 4"),
    )
    rows = [{**row, **defaults, "landed_at": datetime(2024, 1, 1)} for row in before]
    rows += [{**row, **defaults, "run_id": "a", "landed_at": NOON} for row in after]
    expected_diff = [
        ("forecast", "z", None, 4, 4, 0, 0, 0),
        ("forecast", "a", "z", 5, 1, 1, 2, 1),
    ]
    assert_same_rows(report("raw_run_diff", plan_lines=rows), expected_diff)
    totals = {"more": (2, 5, 3), "gone": (3, 0, -3), "new": (0, 6, 6)}
    expected_revisions = [
        ("a", None, account, "z", *amounts) for account, amounts in totals.items()
    ]
    assert_same_rows(report("forecast_revisions", plan_lines=rows), expected_revisions)


def test_digests_and_run_summary_after_successful_retry(report):
    entries = [
        ("slow", "warning", "Q007"),
        ("hm", "warn", None),
        (None, "error", "E047"),
        ("Done.", "error", "E047"),
    ]

    def make_job_result(success: bool) -> dict:
        return {
            "dbt_run_result": {"success": success},
            "dbt_log": table("msg level code", *entries),
        }

    polls = table(
        "poll_id job_id run_id job_name job_result",
        *[
            (1, "a", "r", "invoicing", None),
            (2, "b", "r", "planning", None),
            (6, "f", "other", "planning", None),
        ],
        (3, "c", "r", "freshness", {"dbt_run_result": {"success": True}}),
        *[
            (4, "d", "r", "test", make_job_result(False)),
            (5, "e", "r", "test", make_job_result(True)),
        ],
        flow="audit_log",
        status="done",
        polled_at=NOON,
    )
    failures_df = report("failure_digest", job_polls=polls)
    assert_same_rows(failures_df, [("d", "audit_log", "r", "test", 2, "slow\nDone.")])
    digests_df = report("summary_digest", job_polls=polls).select(
        "job_id", "n_lines", "summary"
    )
    assert_same_rows(
        digests_df,
        [("c", 0, "freshness:\n```\n\n```"), ("e", 2, "test:\n```\nslow\nDone.\n```")],
    )
    expected_summary = "Resultat fra kjøringen:\ndbt test:\n```\nslow\nDone.\n```"
    assert_same_rows(
        report("run_summary", job_polls=polls),
        [("audit_log", "r", 2, expected_summary)],
    )
