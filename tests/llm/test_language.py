"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import zlib
from pathlib import Path

from tallyhall.llm.corpus import read_corpus
from tallyhall.llm.language import identify_languages, train_dictionaries
from tallyhall.llm.queries import language_report
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents, table_rows


def test_identifies_language_of_held_out_documents(spark, sample):
    languages = dict(table_rows(sample, "documents", "doc_id", "lang"))
    report = language_report(spark, sample).collect()
    assert len(report) == len(languages) and {row.lang_pred for row in report} == set(
        languages.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 < row.score <= 1
        for row in report
    )
    held_out = [row for row in report if row.held_out]
    accepted = [row for row in held_out if not row.rejected]
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in held_out) / len(held_out)
        > 0.97
    )
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in accepted) / len(accepted)
        > 0.99
    )
    assert len(accepted) / len(held_out) > 0.95


def test_limits_dictionary_size_and_rejects_unknown_script(spark, sample):
    docs = read_corpus(spark, sample, "documents")
    dictionaries = train_dictionaries(
        docs, dictionary_bytes=20_000, sample_documents=50
    )
    assert all(19_000 < len(content) <= 20_000 for content in dictionaries.values())
    assert dictionaries == train_dictionaries(
        docs.repartition(3), dictionary_bytes=20_000, sample_documents=50
    )
    cyrillic_docs = make_documents(spark, [(1, "Это текст на другом языке.")])
    (prediction,) = identify_languages(cyrillic_docs, dictionaries).collect()
    assert (
        prediction.closest,
        prediction.margin,
        prediction.score,
        prediction.language,
    ) == ("de", 0, 0.25, "und")


def test_identifies_language_of_short_texts(spark, sample):
    docs = read_corpus(spark, str(Path(sample).with_name("sf0.1")), "documents")
    short_docs = docs.filter("length(text) <= 150")
    predictions = identify_languages(
        short_docs, train_dictionaries(docs.filter("length(text) > 150"))
    )
    assert (
        predictions.join(short_docs, "doc_id").filter("closest = lang").count()
        > 0.94 * short_docs.count()
    )


def test_handles_edge_case_documents(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    dictionaries = train_dictionaries(docs)
    predictions = identify_languages(docs, dictionaries).collect()
    assert dictionaries.keys() == {"en", "no"} and len(predictions) == len(
        EDGE_CASE_DOCUMENTS
    )
    assert {(row.doc_id, row.score) for row in predictions if row.closest == "und"} == {
        (n, 0) for n in (1, 2, 3, 11, None)
    }
    assert [row.language for row in predictions if row.doc_id == 6] == ["no"]


def test_language_is_undetermined_without_training_data(spark):
    dictionaries = train_dictionaries(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), dictionaries).isEmpty()
    assert (
        identify_languages(make_documents(spark, [(1, "some text")]), dictionaries)
        .first()
        .closest
        == "und"
    )
