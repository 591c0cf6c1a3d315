"""Tests that all connected components iterations share one broadcast limit."""

from clientela.operators.components import connected_components
from clientela.operators.joins import Lookup
from tests.builders import make_df
from tests.comparison import assert_same_rows


def test_parent_table_near_limit_is_not_broadcast_every_iteration(tight, monkeypatch):
    original_join = Lookup.join
    broadcast_row_counts = []

    def spy_on_join(lookup: Lookup, *args):
        broadcast_row_counts.append(lookup.n_rows * lookup.is_small)
        return original_join(lookup, *args)

    monkeypatch.setattr(Lookup, "join", spy_on_join)
    edges_df = make_df(
        tight,
        "a bigint, b bigint",
        [(node, node - 1) for node in range(120) if node % 3],
    )
    assert Lookup.of(edges_df).is_small
    assert_same_rows(
        connected_components(edges_df).collect(),
        [(n, n - n % 3) for n in range(120) if n % 3],
    )
    assert sum(broadcast_row_counts) <= edges_df.count()
