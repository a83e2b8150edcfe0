"""A toxicity classifier trained to be invariant to identity terms.

Abuse often targets groups, so a naive classifier learns to treat any mention of a group as toxic. To counter
this, identity terms in labelled sentences are swapped and the change in the logit is penalised (counterfactual
logit pairing; Garg et al., 2019). The model is a sparse logistic regression on the length-normalised counts of
words and their stems over the whole text.

Spark selects the informative features and converts the labelled sample to sparse vectors. Only those are
collected for fitting, so `max_rows` and `max_features` bound its memory use. Scoring needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
)

from tallyhall.llm.corpus import document_id, valid_utf8_text, hash_to_uniform
from tallyhall.llm.identity_terms import IDENTITY_TERMS, WORD_PATTERN, IdentitySwapper
from tallyhall.llm.logistic import SparseRows, fit_logistic
from tallyhall.llm.tasks import WorkerSingleton, WordCache, map_rows
from tallyhall.session import saved, shuffle_partitions

THRESHOLD = 0.7
MAX_ROWS = 20_000
MAX_FEATURES = 2_000
STEM_LENGTHS = (4, 5, 6)
# Critical value of the G-test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_MAX_BUFFERED_FEATURES = 200_000
_TYPICAL_WORDS = 100


class ToxicityModel(NamedTuple):
    """The bias (the logit of a text with no known features) and the weight of each word and stem (keyed as "stem*")."""

    bias: float
    weights: Mapping[str, float]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.01,
    max_rows: int = MAX_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most `max_rows` of the `docs` whose `labels.toxic` is 0 or 1.

    `pairing` is the weight of the counterfactual logit pairing penalty (0 disables it), and `sparsity` is the L1
    penalty weight. Rows with a null id or label are ignored, a document with conflicting labels counts as toxic,
    and duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    sample = _sample_labelled_documents(docs, labels, max_rows)
    features = _select_features(sample, max_features)
    feature_index = {feature: index for index, feature in enumerate(features)}
    swapper = IdentitySwapper(identity_terms)

    def vectorise(rows: Iterator[tuple]) -> Iterator[tuple]:
        index_cache = WordCache(
            lambda word: [
                feature_index[feature]
                for feature in _extract_features(word)
                if feature in feature_index
            ]
        )
        for doc_id, toxic, text in rows:
            yield doc_id, toxic, *_compute_feature_densities(
                index_cache, WORD_PATTERN.findall(text.lower())
            )
            for words, swapped in swapper.counterfactuals(text):
                yield doc_id, None, *_compute_feature_densities(
                    index_cache, words, less=swapped
                )

    vectors = map_rows(
        sample,
        vectorise,
        "doc_id long, toxic int, places array<int>, values array<float>",
    )
    vectors = vectors.toArrow().sort_by("doc_id")
    examples = vectors.filter(vectors["toxic"].is_valid())
    pair_deltas = vectors.filter(vectors["toxic"].is_null())
    bias, weights = fit_logistic(
        SparseRows(examples["places"], examples["values"], len(features)),
        examples["toxic"].to_numpy(),
        SparseRows(pair_deltas["places"], pair_deltas["values"], len(features)),
        pairing,
        sparsity,
    )
    return ToxicityModel(
        bias,
        {features[index]: float(weights[index]) for index in np.flatnonzero(weights)},
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` in [0, 1] based only on its text. With no words, the logit is the bias."""
    return docs.select(
        document_id(), _score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns and duplicates."""
    return docs.filter(_score_column(docs.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    word_weights = WorkerSingleton(spark, _build_word_weight_cache, dict(model.weights))
    bias = model.bias

    def score_text(text: str) -> float:
        words = WORD_PATTERN.findall(text.lower())
        logit = bias + _occurrence_weight(len(words)) * sum(
            map(word_weights.get().__getitem__, words)
        )
        return (1 + math.tanh(logit / 2)) / 2

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in texts], pa.float64())

    return score(valid_utf8_text())


def _build_word_weight_cache(weights: Mapping[str, float]) -> WordCache:
    return WordCache(
        lambda word: sum(weights.get(feature, 0) for feature in _extract_features(word))
    )


def _extract_features(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _occurrence_weight(n_words: int) -> float:
    """Return the weight of one occurrence: nearly 1 in a sentence, inversely proportional to length in a long text."""
    return _TYPICAL_WORDS / (n_words + _TYPICAL_WORDS)


def _compute_feature_densities(
    index_cache: WordCache, words: list[str], less: Iterable[str] = ()
) -> tuple[list[int], list[float]]:
    """Return the sparse feature vector (indices, values) of `words` minus that of `less`, a text of equal length."""
    counts = Counter(index for word in words for index in index_cache[word])
    counts.subtract(index for word in less for index in index_cache[word])
    indices = [index for index, count in counts.items() if count]
    return indices, [
        counts[index] * _occurrence_weight(len(words)) for index in indices
    ]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `toxic` and `text` for the `max_rows` labelled documents with the lowest id hashes."""
    doc_labels = labels.select(document_id(), col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = saved(
        doc_labels.join(docs.select(document_id()), "doc_id", "left_semi"), "labels"
    )
    # Pre-filter so the final top-k receives on the order of `max_rows` rows, regardless of the number of tasks.
    candidates = doc_labels.filter(
        hash_to_uniform("doc_id") * doc_labels.count() < 2 * max_rows + 100
    )
    sampled_labels = broadcast(
        candidates.orderBy(hash_to_uniform("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select(document_id(), valid_utf8_text()).join(sampled_labels, "doc_id")
    sample = saved(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        "labelled-texts",
    )
    return sample.repartition(shuffle_partitions(docs.sparkSession), "doc_id")


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Select the top features by G statistic among those that occur in a larger share of toxic than non-toxic texts."""

    def count_document_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        total_counts, toxic_counts = Counter(), Counter()
        for toxic, text in rows:
            features = {
                feature
                for word in set(WORD_PATTERN.findall(text.lower()))
                for feature in _extract_features(word)
            }
            total_counts.update(features)
            toxic_counts.update(features if toxic else ())
            if len(total_counts) > _MAX_BUFFERED_FEATURES:
                yield from (
                    (feature, toxic_counts[feature], count)
                    for feature, count in total_counts.items()
                )
                total_counts, toxic_counts = Counter(), Counter()
        yield from (
            (feature, toxic_counts[feature], count)
            for feature, count in total_counts.items()
        )

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / n_texts)).otherwise(0.0)
            for n in (n_toxic, n_texts - n_toxic)
        )

    total_toxic, total_texts = map(
        lit, sample.select(count_if(col("toxic") == 1), F.count("*")).first()
    )
    n_toxic = F.sum("n_toxic")
    n_texts = F.sum("n_texts")
    g_statistic = 2 * (
        log_likelihood(n_toxic, n_texts)
        + log_likelihood(total_toxic - n_toxic, total_texts - n_texts)
        - log_likelihood(total_toxic, total_texts)
    )
    top_features = (
        map_rows(
            sample.select("toxic", "text"),
            count_document_frequencies,
            "feature string, n_toxic long, n_texts long",
        )
        .groupBy("feature")
        .agg(
            when(n_toxic * total_texts > total_toxic * n_texts, g_statistic).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= _MIN_CHI_SQUARED)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return [row.feature for row in top_features.collect()]
