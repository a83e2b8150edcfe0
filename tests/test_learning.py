"""Tests that the ML models outperform simple baselines on held-out data, without data leakage."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from statistics import mean

import pytest

from tallyhall.learning.account_suggestion import invoice_account_suggestion
from tallyhall.learning.payment_risk import late_payment_risk
from tallyhall.learning.postings import unusual_postings
from tallyhall.learning.spending import spend_forecast
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted,
    read_stored_table,
    write_source,
)

JULY = date(2024, 7, 1)


def test_account_suggestions_beat_supplier_mode_baseline(spark, sample, target):
    baseline_sql = """
        with invoices as (
            select distinct *, account is not null and coalesce(invoice_date < '2024-07-01', false) as is_training
            from invoice_versions qualify version_no = max(version_no) over (partition by invoice_id))
        select invoice_id, account, coalesce(
            (select mode(account) from invoices where is_training and supplier_id = i.supplier_id),
            (select mode(account) from invoices where is_training))
        from invoices i where not is_training"""
    held_out = query_duckdb(sample, baseline_sql)
    suggestions = {
        row.invoice_id: row
        for row in invoice_account_suggestion(spark, sample, target=target).collect()
    }
    assert suggestions.keys() == {invoice for invoice, _, _ in held_out}
    assert all(0 <= row.confidence <= 1 for row in suggestions.values())

    accuracy = mean(
        suggestions[invoice].suggested_account == account
        for invoice, account, _ in held_out
        if account
    )
    assert (
        accuracy
        > mean(baseline == account for _, account, baseline in held_out if account)
        + 0.1
    )
    assert read_stored_table(
        spark, target, "models/account_suggestion/quality"
    ).first().accuracy == pytest.approx(accuracy)


def test_account_suggestions_ignore_case_and_held_out_labels(spark, tmp_path):
    def make_invoice(invoice_id, day, account, text):
        return {
            "invoice_id": invoice_id,
            "version_no": 1,
            "invoice_date": day,
            "account": account,
            "invoice_text": text,
        }

    training = [
        make_invoice(
            n, date(2024, 1, 1), *(("rent", "floor") if n < 40 else ("food", "blåbær"))
        )
        for n in range(70)
    ]
    held_out = [
        make_invoice(100, JULY, "travel", "BLÅBÆR!"),
        make_invoice(101, None, "travel", None),
        make_invoice(102, JULY, None, "new"),
    ]
    suggestions_df = invoice_account_suggestion(
        spark, write_source(tmp_path / "all", invoice_versions=training + held_out)
    )
    assert collect_sorted(suggestions_df.drop("confidence")) == [
        (100, "food"),
        (101, "rent"),
        (102, "rent"),
    ]
    assert suggestions_df.filter(
        "invoice_id = 101"
    ).first().confidence == pytest.approx(4 / 7, abs=1e-5)
    untrained_df = invoice_account_suggestion(
        spark, write_source(tmp_path / "scored", invoice_versions=held_out)
    )
    assert collect_sorted(untrained_df) == [
        (invoice_id, None, None) for invoice_id in (100, 101, 102)
    ]


def test_payment_risk_beats_overall_late_rate_baseline(spark, sample, target):
    payments_sql = """
        select invoice_id, first(changed_at order by version_no)::date, first(due_date order by version_no) as due,
            min(changed_at::date) filter (status = 'paid')
        from invoice_versions group by invoice_id having due is not null"""
    invoices = query_duckdb(sample, payments_sql)
    risks = {
        row.invoice_id: row.risk
        for row in late_payment_risk(spark, sample, target=target).collect()
    }
    assert risks.keys() == {
        invoice for invoice, arrived, _, _ in invoices if arrived >= JULY
    }

    late_rate = mean(
        paid > due
        for _, arrived, due, paid in invoices
        if paid and max(arrived, paid) < JULY
    )
    outcomes = [
        (risks[invoice], paid > due)
        for invoice, _, due, paid in invoices
        if paid and invoice in risks
    ]
    brier_score = mean((risk - is_late) ** 2 for risk, is_late in outcomes)
    assert brier_score < 0.8 * mean(
        (late_rate - is_late) ** 2 for _, is_late in outcomes
    )
    assert read_stored_table(
        spark, target, "models/payment_risk/quality"
    ).first().squared_error == pytest.approx(brier_score)


def test_payment_risk_features_use_only_first_invoice_version(spark, tmp_path):
    first_versions = [
        {
            "invoice_id": day,
            "version_no": 1,
            "changed_at": datetime(2024, 7, 5),
            "due_date": date(2024, 7, day),
        }
        for day in (1, 15, 31)
    ]
    risks = collect_sorted(
        late_payment_risk(
            spark, write_source(tmp_path, invoice_versions=first_versions)
        )
    )
    assert 1 > risks[0][2] > risks[1][2] > risks[2][2] > 0
    paid_versions = [
        {**row, "version_no": 2, "status": "paid", "due_date": None, "po_id": 1}
        for row in first_versions
    ]
    assert (
        collect_sorted(
            late_payment_risk(
                spark, write_source(tmp_path, invoice_versions=paid_versions)
            )
        )
        == risks
    )


def test_forecast_beats_prior_year_baseline(spark, sample, target):
    monthly_spend_sql = """
        select cost_centre, date_trunc('month', ledger_date)::date, coalesce(sum(net), 0)
        from (select distinct * from ledger_lines)
        where ledger = 'cash' and is_voucher = 1 and regexp_matches(account, '^[4-8]')
            and cost_centre is not null and ledger_date is not null
        group by all"""
    spend = {
        (centre, month): amount
        for centre, month, amount in query_duckdb(sample, monthly_spend_sql)
    }
    forecast = spend_forecast(spark, sample, target=target).collect()
    expected = [
        (centre, date(2024, month, 1), spend.get((centre, date(2023, month, 1)), 0))
        for centre in {centre for centre, month in spend if month < JULY}
        for month in range(7, 13)
    ]
    assert_same_rows([row[:3] for row in forecast], expected)

    absolute_error = sum(
        abs(row.forecast - float(spend.get(row[:2], 0))) for row in forecast
    )
    assert absolute_error < 0.9 * float(
        sum(abs(row.last_year_spend - spend.get(row[:2], 0)) for row in forecast)
    )
    assert read_stored_table(
        spark, target, "models/spend_forecast/quality"
    ).first().absolute_error == pytest.approx(absolute_error)


def test_forecast_uses_full_seven_year_history(spark, tmp_path, target):
    rng = random.Random(2)
    centre_months = [
        (centre, year, month)
        for year in range(2017, 2025)
        for month in range(1, 13)
        for centre in range(1, 21)
    ]
    lines = [
        {
            **{
                "line_id": line_id,
                "ledger": "cash",
                "is_voucher": 1,
                "account": "4",
                "cost_centre": str(centre),
            },
            "ledger_date": date(year, month, 1),
            "net": round(
                1000
                * centre
                * (6 + month)
                * 1.05 ** (year - 2017)
                * rng.lognormvariate(0, 0.3)
            ),
        }
        for line_id, (centre, year, month) in enumerate(centre_months)
    ]
    forecast = collect_sorted(
        spend_forecast(
            spark, write_source(tmp_path / "all", ledger_lines=lines), target=target
        )
    )
    metrics = read_stored_table(spark, target, "models/spend_forecast/quality").first()
    assert metrics.absolute_error < 0.85 * metrics.absolute_error_of_last_year
    without_first_year = collect_sorted(
        spend_forecast(
            spark, write_source(tmp_path / "later", ledger_lines=lines[240:])
        )
    )
    assert all(
        abs(full[-1] - truncated[-1]) > 0.01
        for full, truncated in zip(forecast, without_first_year, strict=True)
    )


def test_forecast_does_not_leak_future_ledger_lines(spark, awkward, tmp_path):
    training_lines = [
        line
        for line in generate_edge_case_tables(seed=1)["ledger_lines"]
        if (line["ledger_date"] or JULY) < JULY
    ]
    forecast = spend_forecast(spark, awkward).collect()
    assert forecast and all(math.isfinite(row.forecast) for row in forecast)
    assert_same_rows(
        spend_forecast(spark, write_source(tmp_path, ledger_lines=training_lines)),
        forecast,
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    rng = random.Random(6)
    normal_postings = [
        (account, centre, round(rng.lognormvariate(log_mean, 0.3)))
        for account, centre, log_mean in (
            ("rent", "office", 9),
            ("coffee", "office", 3),
            ("fuel", "garage", 6),
        )
        for _ in range(4000)
    ]
    anomalies = [
        ("coffee", "office", 8000),
        ("rent", "office", -8000),
        ("fuel", "office", 400),
    ]
    lines = [
        {
            "line_id": line_id,
            "is_voucher": 1,
            "account": account,
            "cost_centre": centre,
            "net": Decimal(net),
        }
        for line_id, (account, centre, net) in enumerate(anomalies + normal_postings)
    ]
    ranked_df = unusual_postings(
        spark, write_source(tmp_path, ledger_lines=lines + lines[:9])
    )
    actual = collect_sorted(ranked_df.select("review_rank", "line_id", "reason"))
    assert actual == [(1, 0, "amount"), (2, 1, "side"), (3, 2, "combination")]


@pytest.mark.parametrize(
    "job",
    [invoice_account_suggestion, late_payment_risk, spend_forecast, unusual_postings],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward, empty, job):
    assert job(spark, empty).isEmpty()
    rows = job(spark, awkward).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
