"""Tests for lineage reports on deep model dependency chains."""

from unittest.mock import patch

import pytest

from tallyhall.catalog.lineage import dead_models, failed_test_impact, model_build_order
from tallyhall.operators import graph_pieces, graphs
from tests.support import collect_sorted, write_source

DEPTH, N_READERS = 200, 80_000


@pytest.fixture(scope="module")
def deep(tmp_path_factory) -> str:
    """Write a deep model chain whose first model fails a test, with consumers that each depend on two chain models.

    Only consumers of the last model are reports.
    """
    objects = [
        (f"db.s.link{depth}", "model", [f"db.s.link{depth - 1}"])
        for depth in range(DEPTH)
    ]
    for consumer in range(N_READERS):
        depth = consumer % DEPTH
        kind = "report" if depth == DEPTH - 1 else "model"
        objects.append(
            (
                f"db.s.reader{consumer}",
                kind,
                [f"db.s.link{depth}", f"db.s.link{depth * 9 // 10}"],
            )
        )
    entries = [
        {
            "entry_id": entry_id,
            "listing": "manifest",
            "full_name": name,
            "kind": kind,
            "depends_on": dependencies,
        }
        for entry_id, (name, kind, dependencies) in enumerate(objects)
    ]
    failure = {
        "result_id": 1,
        "table_name": "db.s.link0",
        "test_name": "unique",
        "status": "fail",
    }
    return write_source(
        tmp_path_factory.mktemp("deep"), db_objects=entries, test_results=[failure]
    )


def rows_and_passes(build_report) -> tuple[list[tuple], int]:
    """Return the report's sorted rows and the total number of trim, contraction and traversal passes."""
    with (
        patch.object(graph_pieces, "saved", wraps=graph_pieces.saved) as save_spy,
        patch.object(
            graph_pieces, "_merge", wraps=graph_pieces._merge
        ) as contraction_spy,
        patch.object(
            graphs, "_blocks_with_news", wraps=graphs._blocks_with_news
        ) as traversal_spy,
    ):
        rows = collect_sorted(build_report())
    n_trims = sum(call.args[1] == "core" for call in save_spy.call_args_list)
    return rows, n_trims + contraction_spy.call_count + traversal_spy.call_count


def expected_rows_by_link(chain_value_fn, consumer_value_fn) -> list[tuple]:
    chain_rows = [
        (f"db.s.link{depth}", chain_value_fn(depth)) for depth in range(DEPTH)
    ]
    return sorted(
        chain_rows
        + [
            (f"db.s.reader{consumer}", consumer_value_fn(consumer % DEPTH))
            for consumer in range(N_READERS)
        ]
    )


@pytest.mark.parametrize(
    "job, column, of_link, of_reader",
    [
        (model_build_order, "wave", lambda depth: depth, lambda depth: depth + 1),
        (
            failed_test_impact,
            "distance",
            lambda depth: depth,
            lambda depth: depth * 9 // 10 + 1,
        ),
        (
            dead_models,
            "kind",
            lambda depth: None,
            lambda depth: "model" if depth < DEPTH - 1 else None,
        ),
    ],
    ids=["waves", "impact", "dead"],
)
def test_deep_chain_with_high_fan_out_converges_in_few_passes(
    spark, deep, job, column, of_link, of_reader
):
    actual, n_passes = rows_and_passes(
        lambda: job(spark, deep).select("object_name", column)
    )
    assert (
        actual
        == [
            row
            for row in expected_rows_by_link(of_link, of_reader)
            if row[1] is not None
        ]
        and n_passes <= 20
    )


@pytest.mark.parametrize(
    "job, column", [(model_build_order, "wave"), (failed_test_impact, "distance")]
)
def test_cross_database_chain_converges_in_few_passes(spark, tmp_path, job, column):
    names = [f"db{depth:03d}.s.link" for depth in range(DEPTH)]
    entries = [
        {"listing": "manifest", "full_name": names[i], "depends_on": names[:i][-1:]}
        for i in range(DEPTH)
    ]
    source = write_source(
        tmp_path,
        db_objects=entries,
        test_results=[{"table_name": names[0], "status": "fail"}],
    )
    actual, n_passes = rows_and_passes(
        lambda: job(spark, source).select("object_name", column)
    )
    assert actual == list(zip(names, range(DEPTH))) and n_passes <= 24
