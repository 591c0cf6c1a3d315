"""Tests that building master records does not shuffle customers with a single record."""

from collections import Counter

from clientela.plans.identity.master_records import build_customer_master
from tests.comparison import column_values
from tests.costs import measure_shuffle_bytes


def test_customer_master_shuffles_less_than_twice_full_export(
    tight, market_dir, export_bytes
):
    master_df, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: build_customer_master(tight, market_dir)
    )
    assert Counter(column_values(master_df, "n_ids")) == {1: 19_860, 2: 140}
    assert sorted(
        column_values(master_df.filter("recency = 500"), "person_id")
    ) == list(range(20, 40))
    assert shuffle_bytes < 2 * export_bytes
