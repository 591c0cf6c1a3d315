"""Test entity resolution against brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import pytest

from clientela import schema
from clientela.operators.components import connected_components
from clientela.operators.near_duplicates import (
    build_near_duplicate_edges,
    find_near_duplicate_pairs,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows

PROFILE_COLUMNS = ["text", "number", "income", "flag"]
SCHEMA = "id bigint, text string, number int, income float, flag smallint"


def make_random_records(size: int) -> list[tuple]:
    rng = random.Random(4)
    choices = [
        ["", "a", "a,1", "a%2C1", "é"],
        range(25),
        [0.0, -0.0, 0.1, math.inf],
        range(3),
    ]
    return [(rng.randrange(-50, 1000), *map(rng.choice, choices)) for _ in range(size)]


def differing_columns(left: tuple, right: tuple) -> list[str]:
    return [name for name, a, b in zip(PROFILE_COLUMNS, left, right) if a != b]


def reference_component_roots(edges) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, omitting self-mappings."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_finds_all_pairs_differing_in_one_column_across_tiles(any_size):
    records = make_random_records(400)
    min_id_by_profile = {row[1:]: row[0] for row in sorted(records, reverse=True)}
    expected = [
        (*sorted([min_id_by_profile[left], min_id_by_profile[right]]), *diff_columns)
        for left, right in combinations(min_id_by_profile, 2)
        if len(diff_columns := differing_columns(left, right)) == 1
    ]
    pairs_df = find_near_duplicate_pairs(
        make_df(any_size, SCHEMA, records), "id", PROFILE_COLUMNS, profiles_per_tile=2
    )
    assert_same_rows(pairs_df.collect(), expected)


def test_sparse_edges_yield_same_components_as_all_near_duplicate_pairs(spark):
    records = make_random_records(60) + [
        (2000 + i, "crowd", 0, 5.0, 0) for i in range(200)
    ]
    edges = build_near_duplicate_edges(
        make_df(spark, SCHEMA, records), "id", PROFILE_COLUMNS
    ).collect()
    all_pairs = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if len(differing_columns(a[1:], b[1:])) <= 1
    ]
    assert reference_component_roots(edges) == reference_component_roots(all_pairs)
    assert len(edges) < 2 * len(records)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect(),
        reference_component_roots(edges).items(),
    )
