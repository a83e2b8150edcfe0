"""Tests for exact and near-duplicate detection, checked against brute-force pairwise comparison."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhall.llm.components import connected_components
from tallyhall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tallyhall.llm.golay import GolayCode, generate_bit_masks
from tallyhall.llm.queries import exact_duplicate_groups, near_duplicate_groups
from tallyhall.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_query_matches_sql,
    make_documents,
    nulls_first,
    random_text,
    table_rows,
    split_words,
)
from tests.support import final_plan, make_df, collect_sorted

DIGESTS_SCHEMA = "doc_id long, digest binary, n_bytes int, checksum long"


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_near_duplicates(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    indices = range(len(rows))
    edges = [
        (i, j)
        for i, j in combinations(indices, 2)
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    return collect_sorted(
        (
            rows[index][0],
            f"{fingerprints[index]:016x}",
            min((rows[member][0] for member in component), key=nulls_first),
        )
        for component in reference_components(indices, edges)
        for index in component
    )


def test_exact_duplicates_match_reference_sql_on_sample(spark, sample):
    assert_query_matches_sql(spark, exact_duplicate_groups, sample)


@pytest.mark.parametrize(
    ("keep", "choose", "n_levels"), [("smallest", min, 1), ("largest", max, 4)]
)
def test_find_exact_duplicates_handles_edge_cases(spark, keep, choose, n_levels):
    rows = EDGE_CASE_DOCUMENTS + [
        (index, "one" if index % 3 else f"text {index % 50}")
        for index in range(100, 700)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        group = [row[0] for row in rows if (row[1] or "") == (text or "")]
        keep_id = choose(group, key=nulls_first)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert collect_sorted(
        find_exact_duplicates(make_documents(spark, rows), keep, n_levels).drop(
            "checksum"
        )
    ) == collect_sorted(expected)


def test_merge_runs_uses_sort_aggregation_and_requires_matching_length_and_checksum(
    spark,
):
    # Simulate a digest collision.
    digest = b"\xff" * 32
    digests = make_df(
        spark,
        [(1, digest, 5, 7), (2, digest, 5, 7), (3, digest, 6, 7), (4, digest, 5, 8)],
        DIGESTS_SCHEMA,
    )
    merged = merge_runs(digests, "smallest", n_levels=3)
    assert collect_sorted(merged.select("keep_id", "group_size")) == [
        (1, 2),
        (3, 1),
        (4, 1),
    ]
    plan = final_plan(merged)
    assert plan.count("Exchange ") == 4 and not re.search(
        "HashAggregate|Python|Arrow", plan
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated = drop_exact_duplicates(docs, "largest")
    assert deduplicated.columns == docs.columns and set(deduplicated.collect()) < set(
        docs.collect()
    )
    assert [row[0] for row in collect_sorted(deduplicated)] == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        10,
        11,
        2**63 - 1,
        None,
    ]


def test_words_within_hamming_distance_two_share_a_golay_key():
    code = GolayCode()
    masks = np.array(generate_bit_masks(23, 2))
    for word in [0, 1, 0b11, 0b111, *random.Random(1).sample(range(1 << 23), 50)]:
        indices, keys = code.fuzzy_keys(word ^ masks)
        assert set(np.bincount(indices)) <= {1, 6} and keys.max() < 4096
        assert len(set(indices[np.isin(keys, keys[indices == 0])])) == len(masks)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 4), (1, 2), (2, 1), (2, 4), (2, 999), (3, 4), (4, 6)],
)
def test_link_similar_fingerprints_matches_brute_force_components(
    spark, max_distance, max_bucket
):
    rng, nodes = random.Random(max_distance), set()
    for cluster_size in [150, *[4] * 80]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            nodes.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
                )
                - 2**63
            )
    similar_pairs = {
        pair
        for pair in combinations(sorted(nodes), 2)
        if hamming_distance(*pair) <= max_distance
    }
    edges = link_similar_fingerprints(
        make_df(spark, zip(nodes), "node long"), max_distance, max_bucket
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert reference_components(nodes, edges) == reference_components(
        nodes, similar_pairs
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(400)] + [
        (-1, leaf) for leaf in range(1_000, 1_400)
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_200, 2_400)) for _ in range(180)
    ]
    actual = {}
    for node, component in connected_components(
        make_df(spark, edges, "one long, other long")
    ).collect():
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_near_duplicates_match_reference_on_sample(spark, sample):
    expected = reference_near_duplicates(
        table_rows(sample, "documents", "doc_id", "text")
    )
    assert collect_sorted(near_duplicate_groups(spark, sample)) == expected


def test_near_deduplication_handles_edge_cases_and_large_cluster(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (index, f"{random_text(3, 400)} {index}") for index in range(100, 250)
    ]
    docs = make_documents(spark, rows)
    expected = reference_near_duplicates(rows)
    assert (
        collect_sorted(
            find_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
        )
        == expected
    )

    deduplicated = drop_near_duplicates(docs)
    component_ids = sorted(
        {component for doc_id, _, component in expected if doc_id in range(100, 250)}
    )
    assert deduplicated.columns == docs.columns and len(component_ids) < 30
    assert [row[0] for row in collect_sorted(deduplicated)] == [
        -(2**63),
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        10,
        11,
        *component_ids,
        None,
        None,
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
