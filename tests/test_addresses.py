"""Tests for address matching against a brute-force comparison of all buildings and registry records."""

import random

import pytest

from tallyhall.estate.addresses import (
    building_registry_match,
    match_addresses,
    build_candidate_street_pairs,
)
from tallyhall.estate.feeds import ADDRESS_FIELDS, get_current_records
from tallyhall.sources.inputs import read_input
from tests.support import assert_same_rows, make_df

SCHEMA = "id string, street string, house string, postcode string"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_matches(buildings, registry):
    def normalise(text):
        return (text or "").lower().replace(" ", "")

    for building_id, street, house, postcode in buildings:
        distances = [
            (edit_distance(normalise(street), normalise(registry_street)), registry_id)
            for registry_id, registry_street, registry_house, registry_postcode in registry
            if (normalise(house), postcode)
            == (normalise(registry_house), registry_postcode)
            and all(
                [
                    normalise(street),
                    normalise(registry_street),
                    normalise(house),
                    postcode,
                ]
            )
        ]
        candidates = [candidate for candidate in distances if candidate[0] <= 2]
        distance, registry_id = min(candidates, default=(None, None))
        yield building_id, registry_id, distance, len(candidates)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_matches_buildings_to_closest_registry_record(spark, request, tables):
    source = request.getfixturevalue(tables)
    landed = read_input(spark, source, "landed_records")
    buildings = get_current_records(landed, "building").select(
        "id", *(f"address.{field}" for field in ADDRESS_FIELDS)
    )
    registry = get_current_records(landed, "registry_address").select(
        "id", *ADDRESS_FIELDS
    )
    assert_same_rows(
        building_registry_match(spark, source),
        brute_force_matches(buildings.collect(), registry.collect()),
    )


@pytest.mark.parametrize("crowded", [0, 10_000])
def test_signature_blocking_finds_all_matches_in_large_block(spark, crowded):
    rng = random.Random(4)

    def add_typos(street: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(street) + 1)
            street = (
                street[:position]
                + rng.choice(["", "a", "ø", "🏠"])
                + street[position + rng.randrange(2) :]
            )
        return street

    streets = [
        "".join(rng.choices("abøæ", k=length))
        for length in (*range(1, 20), 40)
        for _ in range(3)
    ]
    registry = [(f"r{i}", street, "1", "0101") for i, street in enumerate(streets)]
    buildings = [
        (f"b{i}", add_typos(street), "1", "0101")
        for i, street in enumerate(streets * 10)
    ]
    matched = match_addresses(
        make_df(spark, buildings, SCHEMA), make_df(spark, registry, SCHEMA), crowded
    )
    assert_same_rows(matched, brute_force_matches(buildings, registry))


def test_candidate_pairs_grow_linearly_for_streets_with_long_common_prefix(spark):
    rng = random.Random(5)
    streets = [
        "dronningmaudsogkonghaakonsalle" + "".join(rng.choices("abcdefghijkl", k=10))
        for _ in range(4_000)
    ]
    addresses = [(f"r{i}", street, "1", "0101") for i, street in enumerate(streets)]

    def count_candidate_pairs(n_streets: int) -> int:
        addresses_df = make_df(spark, addresses[:n_streets], SCHEMA).drop("id")
        return (
            build_candidate_street_pairs(addresses_df, addresses_df).distinct().count()
        )

    assert count_candidate_pairs(4_000) < 6 * count_candidate_pairs(1_000) < 60_000
    buildings = [
        (address_id, street[:31] + street[32:] + "x", *blocking_key)
        for address_id, street, *blocking_key in addresses[:20]
    ]
    matched = match_addresses(
        make_df(spark, buildings, SCHEMA), make_df(spark, addresses[:300], SCHEMA)
    )
    assert_same_rows(matched, brute_force_matches(buildings, addresses[:300]))
