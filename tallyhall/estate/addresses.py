"""Fuzzy-match buildings to land-registry addresses, allowing for differences in street spelling.

Addresses are blocked by postcode and house number. Most blocks contain few streets, which are compared
pairwise. In large blocks, streets are compared only if they share a signature, which is guaranteed for
streets within edit distance two. Streets that share a signature differ only in the quarter of the text it
excludes, so blocks that are still too large are split again using signatures of that remainder. Splitting stops
at the latest when two characters remain, at which point all streets sharing a signature match. No matches
are missed, and few unnecessary candidate pairs are generated.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    floor,
    inline,
    left,
    length,
    levenshtein,
    right,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyhall.estate.feeds import ADDRESS_FIELDS, get_current_records
from tallyhall.operators.joins import lookup_join
from tallyhall.operators.unions import union_all
from tallyhall.session import checkpoint, saved, shuffle_partitions
from tallyhall.sources.inputs import read_input
from tallyhall.sources.literals import nested_literal

MAX_EDIT_DISTANCE = 2
LARGE_BLOCK_THRESHOLD = 64
_STREET_SEGMENTS = 8
_BLOCKING_KEY = ["postcode", "house"]


def match_addresses(
    buildings: DataFrame,
    registry: DataFrame,
    block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each building's closest registry match, its edit `distance`, and the number of candidates.

    Both DataFrames have `id`, `street`, `house` and `postcode`. Case and spaces in street and house are
    ignored, and incomplete addresses never match. Ties are broken by the smallest id.
    """
    is_complete = " and ".join(f"{field} != ''" for field in ADDRESS_FIELDS)
    buildings = checkpoint(_normalise_addresses(buildings))
    registry_addresses = checkpoint(
        _normalise_addresses(registry)
        .filter(is_complete)
        .groupBy(*ADDRESS_FIELDS)
        .agg(count("*").alias("n_records"), F.min("id").alias("registry_id"))
    )
    pairs = build_candidate_street_pairs(
        buildings.filter(is_complete).select(*ADDRESS_FIELDS).distinct(),
        registry_addresses,
        block_threshold,
    )
    best_matches = (
        pairs.withColumn(
            "distance", levenshtein("street", "listed_street", MAX_EDIT_DISTANCE)
        )
        .filter("distance >= 0")
        .distinct()
        .groupBy(*ADDRESS_FIELDS)
        .agg(
            F.min(struct("distance", "registry_id")).alias("best"),
            F.sum("n_records").alias("n_candidates"),
        )
    )
    return lookup_join(buildings, best_matches, ADDRESS_FIELDS).selectExpr(
        "id as building_id",
        "best.registry_id",
        "best.distance",
        "coalesce(n_candidates, 0) as n_candidates",
    )


def build_candidate_street_pairs(
    addresses: DataFrame,
    registry: DataFrame,
    block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Pair each of the distinct `addresses` with every candidate `listed_street` from `registry`."""
    join_keys = [*_BLOCKING_KEY, "signature"]
    addresses, registry = (
        df.selectExpr("*", "0L as signature", "street as rest")
        for df in (addresses, registry)
    )
    pairs = []
    while True:
        large_blocks = (
            registry.filter(length("rest") > MAX_EDIT_DISTANCE)
            .groupBy(*join_keys)
            .count()
            .filter(col("count") > block_threshold)
        )
        candidates = registry.drop("rest").withColumnRenamed("street", "listed_street")
        if large_blocks.isEmpty():
            return union_all(
                [*pairs, lookup_join(addresses, candidates, join_keys, "inner")]
            ).drop("signature", "rest")
        large_blocks = saved(large_blocks, "crowded-streets")
        pairs.append(
            lookup_join(
                addresses,
                lookup_join(candidates, large_blocks, join_keys, "left_anti"),
                join_keys,
                "inner",
            )
        )
        addresses = _with_signatures(
            lookup_join(addresses, large_blocks, join_keys, "left_semi"), (-1, 0, 1)
        )
        registry = _with_signatures(
            lookup_join(registry, large_blocks, join_keys, "left_semi"), (0,)
        )


def _with_signatures(addresses: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    # Repartition explicitly: computing signatures is far more expensive than the small input size suggests.
    repartitioned = addresses.repartition(
        shuffle_partitions(addresses.sparkSession), "street"
    )
    other_columns = [
        name for name in addresses.columns if name not in ("signature", "rest")
    ]
    return saved(
        repartitioned.select(*other_columns, inline(_build_signatures(length_deltas))),
        "street-signatures",
    )


def _normalise_addresses(addresses: DataFrame) -> DataFrame:
    normalised_exprs = (
        f"replace(lower({field}), ' ', '') as {field}" for field in ("street", "house")
    )
    return addresses.selectExpr("id", "postcode", *normalised_exprs)


def _build_signatures(length_deltas: tuple[int, ...]) -> Column:
    """For each pair of segments in `rest`, hash the other segments as `signature` and keep the pair as the new `rest`.

    When a registry street is split into equal segments, two edits affect at most two of them and leave the
    text before, between and after those unchanged. That text is located in a building's street by trying
    each of `length_deltas` as the change in length of each excluded segment.
    """
    variants = [
        (first, second, first_delta, first_delta + second_delta)
        for first, second in combinations(range(_STREET_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    ]
    street = col("rest")

    def build_signature(variant: Column) -> Column:
        first, second, shift_between, shift_after = (variant[i] for i in range(4))
        registry_length = length(street) - shift_after

        def offset(segment: Column) -> Column:
            return floor(segment * registry_length / _STREET_SEGMENTS).cast("int")

        prefix = left(street, offset(first))
        middle = substring(
            street,
            offset(first + 1) + shift_between + 1,
            offset(second) - offset(first + 1),
        )
        suffix = right(street, registry_length - offset(second + 1))
        first_length = offset(first + 1) - offset(first)
        second_length = offset(second + 1) - offset(second)
        remainder = concat(
            substring(street, offset(first) + 1, first_length + shift_between),
            substring(
                street,
                offset(second) + shift_between + 1,
                second_length + shift_after - shift_between,
            ),
        )
        signature = xxhash64(
            "signature", prefix, first_length, middle, second_length, suffix
        )
        return struct(signature.alias("signature"), remainder.alias("rest"))

    return array_distinct(
        transform(nested_literal(variants, "array<array<int>>"), build_signature)
    )


def building_registry_match(spark: SparkSession, source: str) -> DataFrame:
    """Match each building to its land-registry address, allowing for spelling differences."""
    landed_records = read_input(spark, source, "landed_records")
    buildings = get_current_records(landed_records, "building").select(
        "id", "address.*"
    )
    return match_addresses(
        buildings, get_current_records(landed_records, "registry_address")
    )
