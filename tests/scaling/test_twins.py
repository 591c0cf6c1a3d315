"""Tests that customer deduplication groups only candidate duplicate profiles."""

from clientela.plans.identity.twins import merge_twin_customers
from tests.comparison import assert_same_table, expected_table
from tests.costs import measure_shuffle_bytes


def test_unique_profiles_are_not_materialised_or_shuffled(
    tight, market_dir, export_bytes
):
    merged_table, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: merge_twin_customers(tight, market_dir).toArrow()
    )
    assert_same_table(merged_table, expected_table(market_dir, "merge_twin_customers"))
    # At this scale, most of the shuffle is the fixed overhead of hot key detection.
    assert shuffle_bytes < 0.6 * export_bytes
