"""Joins between a large table and a derived lookup table whose size is not known in advance."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from clientela.operators.sketches import find_frequent_values
from clientela.workspace import checkpoint_with_metrics, get_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.clientela.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys below this share of rows are never salted; adaptive query execution handles any skew they cause.
MIN_HOT_KEY_SHARE = 0.001

# Multiple salts per task balance the load, since salts hash unevenly across partitions.
SALTS_PER_TASK = 64

# With three bits set per key, this load gives the Bloom filter a false positive rate of about 1%.
KEYS_PER_FILTER_WORD = 4
BYTES_PER_FILTER_WORD = 32

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size that can be reused across joins.

    If it fits within the broadcast limit, it is broadcast and the large side is not shuffled. Otherwise
    both sides are shuffled, and the large side's hot keys are salted across all partitions.
    """

    table: DataFrame
    n_rows: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, n_broadcasts: int = 1) -> Self:
        """Checkpoint ``df`` and estimate its size.

        For a table that is joined repeatedly, as in a loop, the broadcast limit is divided by ``n_broadcasts``.
        """
        table, metrics = checkpoint_with_metrics(
            df, rows=count("*"), bytes=F.sum(_row_bytes(df))
        )
        return cls(
            table,
            metrics["rows"],
            (metrics["bytes"] or 0) * n_broadcasts <= _broadcast_limit(df),
        )

    def renamed(self, renames: Mapping[str, str]) -> Self:
        return replace(
            self,
            table=self.table.toDF(
                *(renames.get(name, name) for name in self.table.columns)
            ),
        )

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: JoinType = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join ``df`` to this table on identically named join keys, using null-safe equality.

        Detecting hot keys takes an extra pass over ``df``. Pass ``hot_keys=False`` if the keys cannot be skewed.
        """
        lookup_df, join_keys = self.table, list(on)
        if hot_keys and not self.is_small:
            df, lookup_df = _salt_hot_keys(df, lookup_df, join_keys)
            join_keys.append("_salt")
        join_conditions = [
            (
                equal_null(key, f"_lookup_{key}")
                if df.schema[key].nullable and lookup_df.schema[key].nullable
                else col(key) == col(f"_lookup_{key}")
            )
            for key in join_keys
        ]
        lookup_df = lookup_df.withColumnsRenamed(
            {key: f"_lookup_{key}" for key in join_keys}
        )
        joined = df.join(
            lookup_df.hint("broadcast" if self.is_small else "merge"),
            join_conditions,
            how,
        )
        return joined.drop("_salt", *(f"_lookup_{key}" for key in join_keys))

    def join_few(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: JoinType = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Run a :meth:`join` optimized for a low match rate. Only rows that pass the Bloom filter are shuffled."""
        if self.is_small:
            return self.join(df, on, how)
        candidates, unmatched = self.screen(df, on)
        joined = self.join(candidates, on, how, hot_keys)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    def screen(
        self, df: DataFrame, on: Sequence[str], exact_if_small: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using a Bloom filter, without shuffling it.

        Rows with equal keys end up in the same output. The filter size is capped at the broadcast limit, so the
        false positive rate rises for very large key sets. With ``exact_if_small``, a table within that limit uses
        broadcast semi and anti joins instead, which give no false positives.
        """
        if exact_if_small and self.is_small:
            return self.join(df, on, "left_semi"), self.join(df, on, "left_anti")
        n_words = max(
            1,
            min(
                self.n_rows // KEYS_PER_FILTER_WORD,
                _broadcast_limit(df) // BYTES_PER_FILTER_WORD,
            ),
        )
        key_hash = xxhash64(
            *(col(key).try_cast(self.table.schema[key].dataType) for key in on)
        )
        word_idx = pmod(shiftright("_key_hash", 18), lit(n_words))
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(_key_hash, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        hashes = self.table.select(key_hash.alias("_key_hash"))
        bloom_df = hashes.groupBy(word_idx.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        probed_df = df.withColumn("_key_hash", key_hash).join(
            broadcast(bloom_df), word_idx == col("_word"), "left"
        )
        might_match = zeroifnull("_bits").bitwiseAND(mask) == mask
        temp_cols = ("_key_hash", *bloom_df.columns)
        return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
            ~might_match
        ).drop(*temp_cols)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table that is needed only once. See :class:`Lookup`."""
    return Lookup.of(lookup_df).join(df, on, how, hot_keys)


def _broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def _row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column plus overhead and all string, binary and nested values."""
    row_size = lit(8 * (len(df.columns) + 2))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_size += coalesce(octet_length(to_json(field.name)) * 4, lit(0))
    return row_size


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its share of rows, and replicate its lookup rows for every salt.

    The salt is a hash of the row and its input partition id, with no dependence on randomness or row order.
    Duplicate rows from different partitions are therefore spread too, and task retries assign the same salts.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in join_keys))
    hot_key_threshold = min(max(0.5 / n_partitions, MIN_HOT_KEY_SHARE), 0.1)
    hot_keys = find_frequent_values(
        df.select(key_hash.alias("key")), hot_key_threshold
    ).collect()
    salt_counts = {
        int(key.value_text): math.ceil(key.share * n_partitions * SALTS_PER_TASK)
        for key in hot_keys
    }
    n_salts = lit(1)
    if salt_counts:
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        n_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
            n_salts
        )
    # Spark cannot hash map types, so serialize them to JSON first.
    hashable_cols = (
        to_json(name) if "map<" in data_type else name for name, data_type in df.dtypes
    )
    return (
        df.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), n_salts)
        ),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))),
    )
