"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, md5

from corpus_pipeline import STAGES, run
from tallyhall.llm.corpus import read_corpus
from tallyhall.llm.packing import assemble_sequences
from tallyhall.llm.queries import toxicity_report, build_training_mix
from tallyhall.llm.simhash import find_near_duplicates
from tallyhall.session import saved
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import collect_sorted


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def collect_sequences(packed):
    return collect_sorted(assemble_sequences(packed).select(md5("ids"), "offsets"))


def run_pipeline_stages(spark, docs, source):
    results = [docs]
    for name, stage in STAGES:
        assert results[-1].columns == docs.columns
        results.append(saved(stage(spark, results[-1], source), name))
    return results[1:]


def test_each_stage_transforms_previous_output(spark, sample):
    source = str(Path(sample).with_name("sf0.1"))
    non_toxic, exact_deduped, near_deduped, mixed, packed = run_pipeline_stages(
        spark, read_corpus(spark, source, "documents"), source
    )
    assert count_doc_ids(non_toxic) == count_doc_ids(
        toxicity_report(spark, source).filter("predicted = 0")
    )
    assert count_doc_ids(exact_deduped) == Counter(
        dict(collect_sorted(non_toxic.select("text", "doc_id"))).values()
    )
    assert count_doc_ids(near_deduped) == count_doc_ids(
        find_near_duplicates(exact_deduped).filter("doc_id = component_id")
    )
    assert count_doc_ids(mixed) == Counter(
        {row.doc_id: row.copies for row in build_training_mix(near_deduped).collect()}
    )
    assert count_doc_ids(packed.filter("piece = 0")) == count_doc_ids(mixed)
    assert (
        10_000
        > non_toxic.count()
        > exact_deduped.count()
        > near_deduped.count()
        > len(count_doc_ids(mixed))
    )
    assert collect_sequences(run(spark, source)) == collect_sequences(packed)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_handles_edge_case_documents_and_empty_input(spark, sample, rows):
    *_, mixed, packed = run_pipeline_stages(spark, make_documents(spark, rows), sample)
    assert count_doc_ids(packed.filter("piece = 0")) == count_doc_ids(
        mixed
    ) and mixed.isEmpty() == (not rows)


def test_handles_invalid_utf8(spark, sample):
    # The malformed text is synthetic test data.
    docs = make_documents(spark, [(1, "", "en", "web")]).withColumn(
        "text", lit(b"cut \xc3 off\xff").cast("string")
    )
    assert count_doc_ids(run_pipeline_stages(spark, docs, sample)[-1]) == {1: 1}
