"""Tests for delivering exports to the planning tool and importing them."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from tallyhall.exports.dimensions import DIMENSIONS, hierarchy_export_run
from tallyhall.exports.imports import planning_import_upsert
from tallyhall.exports.period_balances import (
    ledger_period_balance,
    read_period_balances,
)
from tallyhall.exports.sizes import extract_row_count
from tallyhall.sources.tables import Table
from tallyhall.sources.text_files import current_export
from tests.support import (
    assert_same_rows,
    files_under,
    final_plan,
    finished_steps,
    stopping_at,
    read_stored_table,
    write_source,
)


class FlakyPlanningTool:
    """Fake planning client that fails once on a given export and step."""

    def __init__(self, *fail_on: str):
        self.refused, self.calls = fail_on, []

    def __call__(self, name, step, export):
        if (name, step) == self.refused:
            self.refused = None
            raise ConnectionError(step)
        self.calls.append((name, step))


def test_primary_key_is_md5_of_concatenated_fields(spark, tmp_path):
    line = {
        **{
            "line_id": 1,
            "ledger": "cash",
            "is_voucher": 1,
            "ledger_date": date(2022, 1, 1),
            "net": Decimal("1.25"),
        },
        **{
            "period_name": "2022-01",
            "fk_state_account": "k",
            "account": "Å",
            "cost_centre": "1",
            "product": "2",
        },
        **{"task": "3", "common": "4", "loaded_at": datetime(2022, 1, 1)},
    }
    source = write_source(
        tmp_path,
        ledger_lines=[line, line],
        segment_members=[{"pk": "k", "segment": "state_account", "post": "07"}],
    )
    [row] = ledger_period_balance(spark, source, first_year=2022).collect()
    assert (row.pk, row.sum_net) == (
        md5("2022-0107000000Å1234".encode()).hexdigest(),
        Decimal("2.50"),
    )


def test_balances_use_one_filtered_scan_and_one_shuffle(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = final_plan(read_period_balances(session, sample))
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        "GreaterThanOrEqual(ledger_date,2023-01-01)" in plan
        and "description" not in plan
    )


def test_failed_delivery_skips_later_steps_and_resumes_on_rerun(spark, awkward, target):
    client = FlakyPlanningTool("period_balances", "hierarchy_import")
    with pytest.raises(ConnectionError):
        ledger_period_balance(
            spark, awkward, target=target, run_id="night", client=client
        )
    assert [step for _, step in client.calls] == ["file"]
    published_files = files_under(f"{target}/exports")

    balances_df = ledger_period_balance(
        spark, awkward, target=target, run_id="night", client=client
    )
    assert [step for _, step in client.calls] == [
        "file",
        "hierarchy_import",
        "module_import",
    ]
    assert files_under(f"{target}/exports") == published_files
    assert finished_steps(target, "ledger_export", "night")["success"] == {
        "n_rows": balances_df.count()
    }


def test_new_run_replaces_export(spark, awkward, empty, target):
    ledger_period_balance(spark, awkward, target=target)
    ledger_period_balance(spark, empty, target=target)
    assert current_export(spark, f"{target}/exports/period_balances")["n_rows"] == 0


def test_failed_dimension_does_not_block_other_dimensions(spark, sample, target):
    client = FlakyPlanningTool("task", "file")
    with pytest.raises(ExceptionGroup, match="task"):
        hierarchy_export_run(
            spark, sample, target=target, run_id="night", client=client
        )
    assert len(client.calls) == 15 and "success" not in finished_steps(
        target, "hierarchy_export", "night"
    )

    manifest = hierarchy_export_run(
        spark, sample, target=target, run_id="night", client=client
    ).collect()
    assert {name for name, _ in client.calls[15:]} == {"task"}
    assert "success" in finished_steps(target, "hierarchy_export", "night")
    assert [row.n_columns for row in manifest] == [40, 39, 35, 37, 15, 32]
    assert [row.n_rows for row in manifest] == [
        dimension.read(spark, sample).count() for dimension in DIMENSIONS
    ]
    assert all(
        row.n_bytes == sum(path.stat().st_size for path in files_under(row.location))
        for row in manifest
    )


def test_computed_sizes_match_published_files(spark, awkward, target):
    hierarchy_export_run(spark, awkward, target=target)
    ledger_period_balance(spark, awkward, target=target)
    sizes = extract_row_count(spark, awkward, chunk_bytes=1000).collect()
    assert len(sizes) == 7
    for name, n_rows, n_bytes, n_chunks in sizes:
        export = current_export(spark, f"{target}/exports/{name}")
        assert (n_rows, n_bytes, n_chunks) == (
            export["n_rows"],
            export["n_bytes"],
            len(range(0, n_bytes, 1000)),
        )


def test_import_upsert_is_idempotent(spark, awkward, target):
    first_import_df = planning_import_upsert(spark, awkward, target=target)
    assert {row.import_action for row in first_import_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    tables = [Table(spark, f"{target}/planning/{name}") for name in ("keys", "values")]
    manifests_before = [table.manifest() for table in tables]

    second_import_df = planning_import_upsert(spark, awkward, target=target)
    assert {row.import_action for row in second_import_df.collect()} == {"unchanged"}
    assert [table.manifest() for table in tables] == manifests_before
    assert_same_rows(tables[1].read(), first_import_df.select("pk", "new_net"))
    null_key_df = read_period_balances(spark, awkward).filter("pk is null")
    assert_same_rows(read_stored_table(spark, target, "planning/keyless"), null_key_df)


def test_keys_are_inserted_once_and_before_values(spark, awkward, target):
    with stopping_at("planning/values"):
        planning_import_upsert(spark, awkward, target=target)
    assert not read_stored_table(spark, target, "planning/keys").isEmpty()
    imported_df = planning_import_upsert(spark, awkward, target=target)
    assert_same_rows(
        read_stored_table(spark, target, "planning/keys"), imported_df.select("pk")
    )
