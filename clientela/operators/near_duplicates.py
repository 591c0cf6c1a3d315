"""Exact detection of profiles that differ in at most one column, using blocking to avoid a cross join.

Two such profiles must match on one half of the columns, so a pass over two hashes per row prunes
most rows. Each remaining profile then gets one blocking key per column of its other half, built from
its values with that column excluded. Profiles that share a blocking key form a block and differ only
in the excluded column. Profile columns must not contain missing values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    xxhash64,
)
from pyspark.sql.types import StringType

from clientela.functions.arithmetic import ceil_div
from clientela.functions.binding import evaluate_once
from clientela.functions.missing import is_floating
from clientela.functions.names import quoted
from clientela.operators.duplicates import repeated_keys
from clientela.operators.joins import Lookup, join_lookup
from clientela.workspace import checkpoint, get_shuffle_partitions

PROFILES_PER_TILE = 1_000

_BLOCKING_KEYS = ["_left_out", "_rest"]


def find_near_duplicate_pairs(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    profiles_per_tile: int = PROFILES_PER_TILE,
) -> DataFrame:
    """Return ``id_a``, ``id_b``, ``field_name`` for each pair of distinct profiles differing in exactly one column.

    Each profile is represented by its minimum id. Pairs are generated only within a block, and large
    blocks are split into tiles to distribute their pairs across tasks.
    """
    keyed = _with_blocking_keys(
        checkpoint(_distinct_profiles(_candidates(df, id_column, columns, columns))),
        columns,
    )
    n_tiles = ceil_div(count("*"), profiles_per_tile).alias("_tiles")
    blocks = (
        keyed.groupBy(*_BLOCKING_KEYS)
        .agg(n_tiles, count("*").alias("_size"))
        .filter("_size > 1")
        .drop("_size")
    )
    tiled = checkpoint(join_lookup(keyed, blocks, _BLOCKING_KEYS))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = tiled.select(
            *_BLOCKING_KEYS,
            col("_id").alias(f"_id_{suffix}"),
            col("_value").alias(f"_value_{suffix}"),
            pmod(xxhash64("_value"), "_tiles").alias(f"_tile_{suffix}"),
            explode(sequence(lit(0), col("_tiles") - 1)).alias(f"_tile_{other_suffix}"),
        )
        # Use a fixed partition count, since AQE would size tasks by their input rather than the pairs they produce.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession),
            *_BLOCKING_KEYS,
            "_tile_a",
            "_tile_b",
        )

    return (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("merge"),
            [*_BLOCKING_KEYS, "_tile_a", "_tile_b"],
        )
        .filter(col("_value_a") < col("_value_b"))
        .select(
            least("_id_a", "_id_b").alias("id_a"),
            greatest("_id_a", "_id_b").alias("id_b"),
            lit(list(columns))[col("_left_out")].alias("field_name"),
        )
    )


def build_near_duplicate_edges(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges (``id_a``, ``id_b``) connecting all ids whose profiles differ in at most one column.

    Each id links to the minimum id of its profile, and each profile to the minimum id of each of its
    blocks, so the number of edges is linear in the group size.
    """
    candidates = checkpoint(_candidates(df, id_column, columns, [id_column]))
    profiles = checkpoint(_distinct_profiles(candidates))
    # A half shared only by exact duplicates cannot produce a block with multiple profiles.
    shared_hashes = (
        profiles.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    keyed = _with_blocking_keys(
        join_lookup(profiles, shared_hashes, ["_hash"], "left_semi"), columns
    )
    exact_match_keys = candidates.filter("_half = 0").select(
        lit(-1).alias("_left_out"), col("_profile").alias("_rest"), "_id"
    )
    block_members = keyed.select(*exact_match_keys.columns).union(exact_match_keys)
    min_ids = (
        block_members.groupBy(*_BLOCKING_KEYS)
        .agg(F.min("_id").alias("id_a"), F.max("_id").alias("_last"))
        .filter(col("id_a") < col("_last"))
        .drop("_last")
    )
    edges = (
        Lookup.of(min_ids)
        .join_few(block_members, _BLOCKING_KEYS)
        .select("id_a", col("_id").alias("id_b"))
    )
    return edges.filter(col("id_a") != col("id_b"))


def _candidates(
    df: DataFrame, id_column: str, columns: Sequence[str], distinct_on: Sequence[str]
) -> DataFrame:
    """Return a row for each profile half shared with another record that differs in ``distinct_on``.

    The halves are the even- and odd-indexed columns, which spreads adjacent, correlated columns across both.
    """
    half_hashes = array(*(xxhash64(lit(half), *columns[half::2]) for half in (0, 1)))
    halves = df.select("*", posexplode(half_hashes).alias("_half", "_hash"))
    shared = Lookup.of(repeated_keys(halves, "_hash", xxhash64(*distinct_on))).join_few(
        halves, ["_hash"], "left_semi"
    )
    return shared.select(
        "_half",
        "_hash",
        _serialize_profile(df, columns).alias("_profile"),
        col(id_column).alias("_id"),
    )


def _serialize_profile(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize profiles to comma-separated strings that are equal if and only if the profiles are equal."""

    def serialize_column(name: str) -> str:
        if isinstance(df.schema[name].dataType, StringType):
            return f"url_encode({quoted(name)})"
        # Adding zero normalizes -0.0 to 0.0.
        return (
            f"string({quoted(name)} + 0F)"
            if is_floating(df, name)
            else f"string({quoted(name)})"
        )

    return expr(f"concat_ws(',', {', '.join(map(serialize_column, columns))})")


def _distinct_profiles(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("_half", "_hash", "_profile").agg(
        F.min("_id").alias("_id")
    )


def _with_blocking_keys(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = col("_cells")
    excluded_idx = col("_left_out")
    n_columns = len(columns)
    blocking_key = concat_ws(
        ",",
        F.slice(values, 1, excluded_idx),
        F.slice(values, excluded_idx + 2, n_columns),
    )
    return (
        profiles.withColumn("_cells", evaluate_once(split("_profile", ",")))
        .withColumn(
            "_left_out", explode(sequence(1 - col("_half"), lit(n_columns - 1), lit(2)))
        )
        .select(
            excluded_idx,
            blocking_key.alias("_rest"),
            values[excluded_idx].alias("_value"),
            "_id",
        )
    )
