"""Tests for top-k search with the threshold algorithm against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm.queries import nearest_embeddings
from tallyhall.llm.threshold_search import SortedLists, quantise, top_inner_products
from tests.llm.support import assert_query_matches_sql, with_clashing_columns
from tests.support import make_df, collect_sorted


def make_quantised_vectors(spark, rows):
    return quantise(
        with_clashing_columns(
            make_df(spark, rows, "vec_id long, embedding array<double>")
        ),
        256,
    )


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in products.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def test_nearest_embeddings_match_reference_sql(spark, sample):
    assert_query_matches_sql(spark, nearest_embeddings, sample)


@pytest.mark.parametrize("n_dimensions", [1, 3, 12])
def test_handles_ties_and_duplicates_across_blocks(spark, n_dimensions):
    rng = random.Random(n_dimensions)
    vectors = {
        vec_id: (
            rng.choices(range(-2, 3), k=n_dimensions)
            if vec_id % 3
            else [1] * n_dimensions
        )
        for vec_id in range(-100, 500)
    }
    df = make_quantised_vectors(
        spark,
        [
            (vec_id, [(x + 0.5) / 256 for x in vector])
            for vec_id, vector in vectors.items()
        ],
    )
    actual = top_inner_products(
        df.filter("vec_id % 7 = 0"), df, 5, block_candidates=250, block_queries=40
    )
    assert collect_sorted(actual) == brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], 5
    )


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(1).integers(-250, 250, (20_000, 3)).astype(float)
    index = SortedLists(np.arange(20_000), vectors)
    query = np.array([3.0, -2.0, 0.0])
    actual = index.search(np.array([-1]), query[None], 5)
    assert (
        actual["vec_id"].to_pylist()
        == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
    )
    assert index.n_scored < 2_000


def test_search_terminates_early_with_many_top_scoring_duplicates():
    vectors = np.random.default_rng(1).integers(-250, 250, (21_000, 3)).astype(float)
    vectors[::3] = 250
    index = SortedLists(np.arange(21_000), vectors)
    assert index.search(np.array([3]), vectors[[3]], 5)["vec_id"].to_pylist() == [
        0,
        6,
        9,
        12,
        15,
    ]
    assert index.n_scored < 100


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.integers(0, 5),
    st.sampled_from([1, 3, 200]),
    st.integers(1, 9),
)
def test_batched_queries_match_brute_force(seed, n_vectors, n_dimensions, max_abs, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_vectors) - 9
    vectors = rng.integers(-max_abs, max_abs + 1, (n_vectors, n_dimensions))
    matrix = vectors.astype(np.float32)
    actual = SortedLists(ids, matrix).search(ids[::4], matrix[::4], k)
    expected = brute_force_search(
        dict(zip(ids.tolist(), vectors.tolist())), ids[::4].tolist(), k
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        (query_id, *rest) for query_id, _, *rest in expected
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, []),
        (3, [-0.001]),
        (4, [0.5, -1.0, 2.0]),
        (5, [1e9, 3.0]),
        (6, [-1e9]),
        (7, [2e9]),
    ]
    invalid_rows = [
        (8, None),
        (9, [1.0, None]),
        (10, [math.nan]),
        (11, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    df = make_quantised_vectors(spark, valid_rows * 2 + invalid_rows)
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    assert collect_sorted(top_inner_products(df, df, 10)) == brute_force_search(
        vectors, vectors, 10
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_results_without_candidates(spark, rows):
    assert top_inner_products(
        make_quantised_vectors(spark, rows), make_quantised_vectors(spark, rows), 5
    ).isEmpty()
