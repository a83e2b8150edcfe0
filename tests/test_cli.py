"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tallyhall.cli import build_parser, main
from tallyhall.sources.text_files import current_export


def test_options_are_derived_from_job_parameters():
    def parse_command(command: str) -> dict:
        return vars(
            build_parser().parse_args(
                [*command.split(), "--source", "in", "--target", "out"]
            )
        )

    assert parse_command("upload_chunks --chunk-sizes 4 8")["chunk_sizes"] == [4, 8]
    assert parse_command("audit_log_run --checked-at 2024-12-30T02:00")[
        "checked_at"
    ] == datetime(2024, 12, 30, 2)
    assert "first_year" not in parse_command("ledger_period_balance")


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["dim_tasks", "--source", "in"])
    assert "--target" in capsys.readouterr().err


def test_job_runs_from_command_line(spark, sample, target):
    options = [
        "--source",
        sample,
        "--target",
        target,
        "--first-year",
        "2024",
        "--output",
        f"{target}/result",
    ]
    main(["ledger_period_balance", *options])
    n_rows = current_export(spark, f"{target}/exports/period_balances")["n_rows"]
    assert 0 < n_rows == spark.read.parquet(f"{target}/result").count()
