"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. All but the last
return complete input rows, including any extra columns. Null text is treated as an empty string, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.cli import main
from tallyhall.llm.corpus import read_corpus
from tallyhall.llm.exact_dedup import drop_exact_duplicates
from tallyhall.llm.mixing import repeat_documents
from tallyhall.llm.queries import (
    build_toxicity_model,
    build_training_mix,
    build_training_pieces,
)
from tallyhall.llm.simhash import drop_near_duplicates
from tallyhall.llm.toxicity import drop_toxic
from tallyhall.session import saved


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the source's labels. Without labels, nothing is dropped."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id, even if that row is repeated."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate cluster, even if that row is repeated."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that sources reach their target weights."""
    return repeat_documents(docs, build_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document copies into training sequences, returning one row per chunk with its token ids."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materialising each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
