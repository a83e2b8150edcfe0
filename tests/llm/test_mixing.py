"""Tests for per-source word targets and the sampling that approximates them."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tallyhall.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    repeat_documents,
    compute_source_targets,
)
from tallyhall.llm.queries import source_mix, build_training_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    table_rows,
    split_words,
)
from tests.support import make_df, collect_sorted

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_words = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_mixed(mix, rows):
    """Validate `mix` against (doc_id, text, source) rows and return (sampled words, target) per source."""
    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert collect_sorted(
        (row.doc_id, row.size, row.source) for row in mix
    ) == collect_sorted(expected_sizes)
    sizes, sampled_words = Counter(), Counter()
    for row in mix:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in mix:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(row.copies - row.target / (row.source_size or 1)) < 1
            and row.taken == row.copies * row.size
        )
    return {source: (sampled_words[source], targets[source]) for source in sizes}


def test_sampled_word_counts_approximate_targets(spark, sample):
    rows = table_rows(sample, "documents", "doc_id", "text", "source")
    for sampled_words, target in assert_mixed(
        source_mix(spark, sample).collect(), rows
    ).values():
        assert sampled_words == pytest.approx(target, rel=0.02)


def test_mix_caps_small_sources_at_three_copies_and_is_deterministic(spark):
    rng = random.Random(1)
    shares = {
        "hot": 60,
        "Zed": 20,
        "ä": 9,
        "\U0001f600": 6,
        "\uff5e": 3,
        None: 2,
        "tiny": 1,
    }
    sources = rng.choices(list(shares), shares.values(), k=1_500)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    mix = build_training_mix(make_documents(spark, rows)).collect()
    for sampled_words, target in assert_mixed(
        mix, [(doc_id, text, source) for doc_id, text, _, source in rows]
    ).values():
        assert sampled_words == pytest.approx(target, rel=0.02)
    assert {row.copies for row in mix if row.source == "tiny"} == {3}
    assert collect_sorted(
        build_training_mix(make_documents(spark, rows[::-1]).repartition(5))
    ) == collect_sorted(mix)


def test_sample_has_fixed_size_and_respects_inclusion_probabilities(spark):
    docs = make_documents(
        spark,
        [(doc_id, "five words in each text", None, "web") for doc_id in range(4_000)],
    )
    sizes = compute_document_sizes(docs, preference=col("doc_id") % 2)
    targets = compute_source_targets(
        sizes,
        make_df(spark, [("web", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA),
        total_words=30_000,
    )
    samples = [
        {
            row.doc_id
            for row in mix_sources(sizes, targets, seed).filter("copies = 2").collect()
        }
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    for sampled_ids in samples:
        assert len(sampled_ids) == 2_000 and sum(
            doc_id % 2 for doc_id in sampled_ids
        ) / 2_000 == pytest.approx(0.625, abs=0.03)


def test_source_without_weight_has_zero_target(spark):
    sizes = compute_document_sizes(
        make_documents(
            spark, [(1, "a b", None, "listed"), (2, "c " * 20, None, "unlisted")]
        )
    )
    targets = compute_source_targets(
        sizes, make_df(spark, [("listed", 1.0)], WEIGHTS_SCHEMA)
    )
    assert collect_sorted(targets) == [("listed", 2, 6.0), ("unlisted", 20, 0.0)]


def test_repeats_edge_case_documents_by_copy_count(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    mix = build_training_mix(docs)
    assert_mixed(
        mix.collect(),
        [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_DOCUMENTS],
    )
    expected = defaultdict(int)
    for row in mix.filter("copies > 0").collect():
        expected[row.doc_id, row.source] += row.copies
    repeated = repeat_documents(docs, mix)
    assert repeated.columns == docs.columns
    assert Counter((row.doc_id, row.source) for row in repeated.collect()) == expected


def test_empty_input_produces_empty_mix(spark):
    assert build_training_mix(make_documents(spark, [])).isEmpty()
