"""Queries that apply each operator to a full corpus table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhall.llm.corpus import read_corpus
from tallyhall.llm.exact_dedup import find_exact_duplicates
from tallyhall.llm.language import UNDETERMINED, identify_languages, train_dictionaries
from tallyhall.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    assign_cyclic_weights,
    compute_source_targets,
)
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.simhash import find_near_duplicates
from tallyhall.llm.threshold_search import quantise, top_inner_products
from tallyhall.llm.token_planes import read_tokens, write_tokens
from tallyhall.llm.tokens import resolve_vocabulary_path
from tallyhall.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tallyhall.llm.url_rules import apply_url_rules
from tallyhall.llm.warc import read_warc, write_warc
from tallyhall.session import new_scratch_path
from tallyhall.sources.literals import literal_rows

SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 1024
URL_RULES = (
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
)


def archived_pages(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    target = target or new_scratch_path(spark, "archive")
    write_warc(read_corpus(spark, source, "pages"), target)
    return read_warc(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    vocabularies: str | None = None
) -> DataFrame:
    """Write all documents as token ids in byte planes, then read them back and return positions and checksums."""
    target = target or new_scratch_path(spark, "tokens")
    vocab_path = resolve_vocabulary_path("word_bpe_49k.json", vocabularies)
    write_tokens(read_corpus(spark, source, "documents"), target, vocab_path, end_id=1)
    return read_tokens(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    return find_near_duplicates(read_corpus(spark, source, "documents")).select(
        "doc_id", "fingerprint", "component_id"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_corpus(spark, source, "documents"))


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents for toxicity, flagging the third held out from training."""
    scores = score_toxicity(
        read_corpus(spark, source, "documents"), build_toxicity_model(spark, source)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, source: str, *, vocabularies: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    pieces = build_training_pieces(
        read_corpus(spark, source, "documents"), vocabularies
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Apply the crawl's allow/block rules to each page URL. URLs that match no rule are allowed."""
    rules = literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_corpus(spark, source, "pages"), rules)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantising to steps of 1/256."""
    vectors = quantise(read_corpus(spark, source, "embeddings"), scale=256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents by identical text, keeping the latest (largest id) in each group."""
    return find_exact_duplicates(
        read_corpus(spark, source, "documents"), keep="largest"
    ).drop("checksum")


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions and the quarter held out from training."""
    docs = read_corpus(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def build_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `source`, excluding the held-out third."""
    labels = read_corpus(spark, source, "labels").filter(~_in_fold(1, of=3))
    return train_toxicity(read_corpus(spark, source, "documents"), labels)


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Build a training mix with the same word count as `docs`, cycling source weights through 1, 2 and 3."""
    sizes = compute_document_sizes(docs)
    return mix_sources(
        sizes,
        compute_source_targets(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


def build_training_pieces(
    docs: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Pack `docs` into 1,024-token sequences and return each piece with its token ids and position."""
    vocab_path = resolve_vocabulary_path("byte_bpe_50k.json", vocabularies)
    return pack_documents(docs, vocab_path, end_id=2, capacity=SEQUENCE_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
