"""Tests for the toxicity classifier: held-out accuracy and identity-term bias."""

import random
import zlib
from pathlib import Path

from tallyhall.llm.identity_terms import IdentitySwapper
from tallyhall.llm.queries import toxicity_report
from tallyhall.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    table_rows,
)
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel(-3.0, {"idiot": 9.0})


def skewed_comments(spark):
    """Return synthetic comments and labels where two identity terms appear only in toxic comments."""
    rng, comments = random.Random(1), []
    for doc_id in range(400):
        toxic = int(doc_id % 4 == 0)
        group = rng.choice(
            ["gay", "muslim"] if toxic else ["tall", "busy", "straight", "christian"]
        )
        noun = rng.choice(
            ["idiot", "moron", "loser", f"slur{doc_id}"]
            if toxic
            else ["baker", "nurse", "pilot"]
        )
        comments.append(
            (
                doc_id,
                f"{random_text(doc_id, 4)}. My {group} neighbour is a {noun}.",
                toxic,
            )
        )
    return make_documents(spark, [row[:2] for row in comments]), make_df(
        spark, [row[::2] for row in comments], LABELS_SCHEMA
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted(
            score_toxicity(make_documents(spark, list(enumerate(texts))), model)
        )
    ]


def test_predicts_held_out_labels(spark, sample):
    source = str(Path(sample).with_name("sf0.1"))
    labels = dict(table_rows(source, "labels", "doc_id", "toxic"))
    report = toxicity_report(spark, source).collect()
    assert len(report) == len(table_rows(source, "documents", "doc_id"))
    for row in report:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        ) and row.predicted == (row.score >= 0.7)
    held_out = [row for row in report if row.held_out]
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.88
        and sum(clean_preds) / len(clean_preds) < 0.005
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(spark):
    docs, labels = skewed_comments(spark)
    texts = [
        f"My {group} neighbour is a {noun}."
        for noun in ("baker", "moron")
        for group in ("gay", "straight")
    ]
    baseline_scores = score_texts(
        spark, train_toxicity(docs, labels, pairing=0), *texts
    )
    paired_scores = score_texts(spark, train_toxicity(docs, labels), *texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        max(paired_scores[:2]) < 0.2
        and abs(paired_scores[0] - paired_scores[1]) < 0.02
        and min(paired_scores[2:]) > 0.9
    )


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    swapper = IdentitySwapper([("red", "green", "blue")])
    assert list(swapper.counterfactuals("Nothing here. The RED team!\nBored.")) == [
        (["the", "red", "team"], ["the", "green", "team"]),
        (["the", "red", "team"], ["the", "blue", "team"]),
    ]


def test_training_on_capped_sample_is_independent_of_partitioning_and_duplicates(spark):
    docs, labels = skewed_comments(spark)
    model = train_toxicity(docs, labels, max_rows=120)
    assert model == train_toxicity(
        docs.union(docs).repartition(3), labels.union(labels), max_rows=120
    )
    assert model != train_toxicity(docs, labels)


def test_detects_toxicity_at_end_of_long_text(spark):
    clean_score, toxic_score = score_texts(
        spark, MODEL, random_text(1, 30_000), random_text(1, 30_000) + " Idiot!" * 300
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_handles_edge_case_documents_and_labels(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS + [(12, "you idiot")])
    non_toxic = drop_toxic(docs, MODEL)
    assert non_toxic.columns == docs.columns and collect_sorted(
        non_toxic
    ) == collect_sorted(make_documents(spark, EDGE_CASE_DOCUMENTS))

    labels = make_df(
        spark,
        [(1, 1), (2, 0), (7, 0), (7, 1), (8, None), (9, 0), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    scored_rows = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = train_toxicity(make_documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert (
        score_texts(spark, model, "you idiot", None) == [0.5, 0.5]
        and score_texts(spark, model) == []
    )
