"""Compression-based language identification.

Zstandard can back-reference a raw-content dictionary as if it were preceding text. Given a dictionary of
sample passages per language, a text compresses best with the dictionary of its own language. If the two
smallest sizes are close, the text is noise, mixed-language or in an unknown language, and the prediction is rejected.
"""

from collections.abc import Iterator, Mapping

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhall.llm.corpus import document_id, valid_utf8_text, hash_to_uniform
from tallyhall.llm.tasks import WorkerSingleton, map_rows
from tallyhall.sources.literals import nested_literal

UNDETERMINED = "und"
DICTIONARY_BYTES = 128 << 10
SAMPLE_DOCUMENTS = 1_000
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02
_COMPRESSION_LEVEL = 6
# Zstandard stores input uncompressed unless it can save several bytes. Padding lets sizes differ for short texts too.
_PADDING = bytes(64)
_PASSAGE_PATTERN = r"(?s).{1,256}"


def train_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a dictionary of distinct passages for each `lang`, at most `dictionary_bytes` in size.

    Passages are sampled by hash from the full text of about `sample_documents` distinct documents per language.
    Rows with a null language or empty text are ignored, and passages are deduplicated. Raises ValueError if there
    are more than `max_languages` languages, which bounds the broadcast size.
    """
    labelled = docs.select(col("lang").cast("string"), valid_utf8_text())
    labelled = labelled.filter("lang is not null and text != ''")
    counts_df = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages."
        )

    n_documents = nested_literal(counts, "map<string, long>")[col("lang")]
    sample = labelled.filter(
        hash_to_uniform("text") * n_documents < sample_documents
    ).distinct()
    passage = explode(regexp_extract_all(lower("text"), lit(_PASSAGE_PATTERN), 0))
    passages = sample.select("lang", passage.alias("passage")).distinct()
    cumulative_window = Window.partitionBy("lang").orderBy(
        xxhash64("passage"), "passage"
    )
    end_offset = F.sum(octet_length("passage")).over(cumulative_window)
    selected = passages.withColumn("end", end_offset).filter(
        col("end") <= dictionary_bytes
    )
    content = array_join(
        sort_array(collect_list(struct("end", "passage")))["passage"], ""
    )
    return {
        lang: bytes(text)
        for lang, text in sorted(
            selected.groupBy("lang").agg(content.cast("binary")).collect()
        )
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each row's `doc_id`, `closest` language, `margin`, `score` (0 to 1) and accepted `language`.

    `margin` is the fraction of bytes that the closest language saves over the second closest. Below `min_margin`,
    the prediction is rejected and `language` is "und". If the text is null or has no letters, or there are no
    dictionaries, both `closest` and `language` are "und" and the score is 0. Ties go to the language that sorts
    first. The prediction depends only on the text, and duplicate rows each get the same result.
    """
    compressors = WorkerSingleton(
        docs.sparkSession, _build_compressors, dict(dictionaries)
    )

    def classify_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, *_find_closest_language(text, compressors.get()))
            for doc_id, text in rows
        )

    texts = docs.select(document_id(), valid_utf8_text())
    predictions = map_rows(
        texts, classify_rows, "doc_id long, closest string, margin double, score double"
    )
    return predictions.withColumn(
        "language",
        when(col("margin") >= min_margin, col("closest")).otherwise(UNDETERMINED),
    )


def _build_compressors(
    dictionaries: Mapping[str, bytes],
) -> dict[str, zstandard.ZstdCompressor]:
    return {
        lang: zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False,
        )
        for lang, content in dictionaries.items()
    }


def _find_closest_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float, float]:
    """Return (language, margin, score). Each byte above the smallest compressed size halves a language's odds."""
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    content = text.lower().encode() + _PADDING
    (min_size, lang), *others = sorted(
        (len(compressor.compress(content)), lang)
        for lang, compressor in compressors.items()
    )
    margin = 1 - min_size / others[0][0] if others else 1.0
    return lang, margin, 1 / (1 + sum(0.5 ** (size - min_size) for size, _ in others))
