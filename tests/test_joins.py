"""Check that broadcast and salted lookup joins return the same rows and avoid partition skew on hot keys."""

import pytest
from pyspark.sql.functions import col, when

from clientela.operators.joins import BROADCAST_LIMIT_KEY, Lookup, join_lookup
from tests.builders import make_df
from tests.comparison import (
    assert_same_rows,
    get_executed_plan,
    largest_partition_share,
)
from tests.sessions import session_with

ROWS = [
    (key, number)
    for number, key in enumerate(["hot"] * 60 + [None] * 30 + ["a", "b", "unknown"])
]
LOOKUP = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(any_size, how):
    matches = [
        (key, number, value)
        for key, number in ROWS
        for lookup_key, value in LOOKUP
        if key == lookup_key
    ]
    unmatched = [row for row in ROWS if row[0] not in dict(LOOKUP)]
    expected = {
        "inner": matches,
        "left": matches + [(*row, None) for row in unmatched],
        "left_semi": [row for row in ROWS if row not in unmatched],
        "left_anti": unmatched,
    }
    df = make_df(any_size, "key string, number int", ROWS)
    lookup_df = make_df(any_size, "key string, value int", LOOKUP)
    assert_same_rows(join_lookup(df, lookup_df, ["key"], how).collect(), expected[how])


def test_broadcasts_only_lookups_within_size_limit(spark):
    session = session_with(
        spark,
        {BROADCAST_LIMIT_KEY: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    small, large = (
        Lookup.of(make_df(session, "id bigint, text string", [(1, "x" * size)]))
        for size in (10, 2000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        small.join(session.range(100), ["id"])
    )
    assert "Broadcast" not in get_executed_plan(large.join(session.range(100), ["id"]))


def test_empty_lookup_reports_zero_rows(spark):
    assert Lookup.of(spark.range(10).filter("false")).n_rows == 0


def test_skewed_join_key_is_spread_across_partitions(as_if_large):
    skewed_key = when(col("id") < 10_000, 0).otherwise(col("id"))
    df = as_if_large.range(20_000).withColumn("key", skewed_key)
    lookup_df = as_if_large.range(20_000).toDF("key")
    assert largest_partition_share(join_lookup(df, lookup_df, ["key"])) < 0.16
