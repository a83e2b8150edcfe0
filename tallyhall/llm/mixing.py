"""Source mixing to target weights using Pareto order sampling (Rosen, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining 0.4
is sampled without replacement, with unequal inclusion probabilities. Documents are ranked by their random
odds divided by their inclusion odds, and a fixed-size sample is taken from the top of the ranking.

Fixing the document count does not fix the word count, so each source is stratified by document length, and
each stratum's rounding error is carried over to the next shorter one.
This scales to any number and size of sources: they are never collected, and large strata are ranked in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhall.llm.corpus import document_id, hash_to_uniform, text_or_empty
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.ordered import over_earlier_rows, running_sum
from tallyhall.session import saved

MAX_COPIES = 3
FRAGMENT_WORDS = 100
_STRATA_PER_DOUBLING = 4
_SAMPLING_KEY = ("doc_id", "source")


def compute_document_sizes(
    docs: DataFrame, preference: Column | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words and `preference`, materialised so texts are read once.

    Words are split on ASCII whitespace, and null text has size 0. `preference` is clamped to [0, 1], with
    null treated as 0; higher values make a document more likely to be sampled. By default it increases with length
    and is 0.5 at FRAGMENT_WORDS, which favours full documents over fragments.
    """
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    clamped_preference = (
        lit(None) if preference is None else least(greatest(preference, lit(0)), lit(1))
    )
    sizes = docs.select(
        document_id(),
        col("source").cast("string"),
        size,
        clamped_preference.cast("double").alias("preference"),
    )
    default_preference = col("size") / (col("size") + FRAGMENT_WORDS)
    return saved(sizes, "sizes").withColumn(
        "preference", coalesce("preference", default_preference)
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weights` round-robin, in code point order with nulls last."""
    sources = saved(
        sizes.select(isnull("source").alias("is_null"), "source").distinct(), "sources"
    )
    indexed_sources = over_earlier_rows(
        sources, [], ["is_null", "source"], place=running_sum(lit(1))
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` share of `total_words` (default: the corpus size).

    Targets are capped at `max_copies` times the source's size; the excess is redistributed by weight until none
    exceeds its cap. Sources without a positive weight get a target of 0. Multiple weights for a source are summed.
    """
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = greatest(F.sum("weight"), lit(0)).cast("double")
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    sources = saved(sources.filter("source_size is not null"), "source-sizes")
    if total_words is None:
        total_words = sources.select(F.sum("source_size")).first()[0] or 0

    cap = (col("source_size") * max_copies).cast("double")
    allocation = lit(0.0)
    prev_n_capped = -1
    while True:
        is_capped = allocation > cap
        n_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = (
            col("weight") * float(total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` words, `copies` and `source` for every row of `sizes`.

    Rows with the same id and source, including duplicate rows, are sampled together as one document. Null ids and
    sources are treated like any other value. Texts with no words get only the guaranteed copies. Ties are broken
    by id. The randomness depends only on ids, sources and `seed`, so reruns are deterministic.
    """
    units = sizes.groupBy(*_SAMPLING_KEY).agg(
        F.sum("size").alias("size"), F.max("preference").alias("preference")
    )
    sources = saved(_with_sampling_rates(targets, units), "source-rates")
    # The preference adjustment keeps every probability between 0 and 1 and preserves the expected word count.
    inclusion_prob = F.expr(
        "fraction * (1 + (1 - fraction) * (preference - mean_preference))"
    )
    uniform = hash_to_uniform(*_SAMPLING_KEY, lit(seed))
    candidates = lookup_join(
        units.filter("size > 0"),
        sources.filter("fraction > 0"),
        ["source"],
        "inner",
        match_nulls=True,
    )
    candidates = candidates.select(
        *_SAMPLING_KEY,
        "size",
        floor(log2("size") * _STRATA_PER_DOUBLING).alias("stratum"),
        inclusion_prob.alias("inclusion"),
        (uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob).alias(
            "odds_ratio"
        ),
    )
    candidates = saved(candidates, "candidates")

    stratum_key = ["source", "stratum"]
    sort_key = ["odds_ratio", "doc_id"]
    ranked = over_earlier_rows(
        candidates.select(*stratum_key, *sort_key),
        stratum_key,
        sort_key,
        rank=running_sum(lit(1)),
    )
    sampled = lookup_join(
        ranked,
        _compute_sample_sizes(candidates),
        stratum_key,
        "inner",
        match_nulls=True,
    ).filter("rank < n_drawn")
    flagged = lookup_join(
        sizes,
        sampled.select(*_SAMPLING_KEY, lit(1).alias("extra")),
        _SAMPLING_KEY,
        match_nulls=True,
    )
    return (
        lookup_join(flagged, sources, ["source"], "inner", match_nulls=True)
        .withColumn("copies", (col("certain") + coalesce("extra", lit(0))).cast("int"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size as taken",
            "copies",
            "source",
        )
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each full row of `docs` by its `copies` in `mix`, dropping rows with zero copies."""
    join_key = struct(
        document_id(), col("source").cast("string").alias("source")
    ).alias("unit")
    copies = mix.filter("copies > 0").select(join_key, "copies").distinct()
    selected_docs = lookup_join(
        docs.select(join_key, struct("*").alias("row")), copies, ["unit"], "inner"
    )
    return selected_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def _with_sampling_rates(targets: DataFrame, units: DataFrame) -> DataFrame:
    """Add each source's guaranteed copies (`certain`), `fraction` to sample and word-weighted `mean_preference`."""
    weighted_mean = try_divide(_deterministic_sum("preference * size"), F.sum("size"))
    preferences = units.groupBy("source").agg(weighted_mean.alias("mean_preference"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = targets.withColumns(
        {"certain": floor(rate), "fraction": rate - floor(rate)}
    )
    return lookup_join(rates, preferences, ["source"], match_nulls=True)


def _compute_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Compute the sample size `n_drawn` per source and stratum. A source has at most a few hundred strata."""
    strata = candidates.groupBy("source", "stratum").agg(
        count("*").alias("n_units"),
        (F.sum("size") / count("*")).alias("mean_size"),
        _deterministic_sum("inclusion * size").alias("due"),
    )
    longest_first = sort_array(
        collect_list(struct("stratum", "n_units", "mean_size", "due")), asc=False
    )

    def allocate_samples(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["due"]
        sample_size = greatest(
            lit(0),
            least(
                F.round(target_words / stratum["mean_size"]).cast("long"),
                stratum["n_units"],
            ),
        )
        allocation = struct(
            stratum["stratum"].alias("stratum"), sample_size.alias("n_drawn")
        )
        remainder = target_words - sample_size * stratum["mean_size"]
        return struct(
            remainder.alias("owed"),
            array_append(acc["sizes"], allocation).alias("sizes"),
        )

    initial_acc = F.expr(
        "named_struct('owed', 0D, 'sizes', cast(array() as array<struct<stratum long, n_drawn long>>))"
    )
    sample_sizes = strata.groupBy("source").agg(
        aggregate(longest_first, initial_acc, allocate_samples)["sizes"].alias("sizes")
    )
    return sample_sizes.select("source", inline("sizes"))


def _deterministic_sum(expr: str) -> Column:
    """Sum a SQL expression as a decimal so the result does not depend on the order of addition."""
    return F.sum(F.expr(expr).cast("decimal(28, 9)")).cast("double")
