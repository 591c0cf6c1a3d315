"""Operators that reduce a change log to the latest records or an SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each key. Map-side partial aggregation keeps hot keys cheap."""
    record = struct(*(name for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(max_by(record, struct(*order_by)).alias("_latest"))
    return latest_df.select(key, "_latest.*").select(*df.columns)


def fingerprint(cols: Sequence[str]) -> Column:
    """Aggregate ``cols`` into a hexadecimal checksum that is independent of row order."""
    row_hash = xxhash64(*cols, *map(isnull, cols))
    return F.hex(xxhash64(F.sum(row_hash.cast("decimal(20, 0)"))))


def with_previous_values(
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    cols: Sequence[str],
    initial_df: DataFrame,
) -> DataFrame:
    """Deduplicate ``changes`` and add ``previous_<name>``, the key's previous non-null value, for each of ``cols``.

    ``initial_df`` has one row per key with the values before any change. The log is range-partitioned into evenly
    sized slices, so a key may span several. Only each slice's last values are carried forward to later slices.
    """
    partitioned = (
        changes.select(key, *order_by, *cols)
        .distinct()
        .repartitionByRange(key, *order_by)
    )
    sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    last_values = (
        max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
        for name in cols
    )
    slice_ends = (
        sliced.groupBy(key, "_slice")
        .agg(*last_values)
        .unionByName(initial_df.withColumn("_slice", lit(-1)))
    )

    def lag_non_null(name: str, window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    w_key = Window.partitionBy(key).orderBy("_slice")
    w_slice = Window.partitionBy(key, "_slice").orderBy(*order_by)
    seeds = slice_ends.select(
        key,
        "_slice",
        *(lag_non_null(name, w_key).alias(f"previous_{name}") for name in cols),
    )
    previous_cols = {
        f"previous_{name}": coalesce(lag_non_null(name, w_slice), f"previous_{name}")
        for name in cols
    }
    return (
        sliced.join(seeds.filter("_slice >= 0"), [key, "_slice"])
        .withColumns(previous_cols)
        .drop("_slice")
    )


def version_history(
    changes: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a key's consecutive changes with equal ``tracked_cols``.

    ``order_by`` must start with the change timestamp and uniquely identify a change; duplicates count once.
    The result has the key, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and ``n_updates``.

    The log is range-partitioned into evenly sized slices, so a key may span several. Each slice is versioned
    independently, then versions are renumbered and the few that cross a slice boundary are merged.
    """
    runs = checkpoint(_runs_within_slices(changes, key, order_by, tracked_cols))
    runs_with_boundaries = join_lookup(runs, _slice_boundaries(runs, key), ["_slice"])
    is_first_key = col(key) == col("_first_key")
    next_start = when(col(key) == col("_next_key"), col("_next_from"))
    partial_versions = runs_with_boundaries.select(
        key,
        (col("_run") + when(is_first_key, col("_versions_before")).otherwise(0)).alias(
            "version_no"
        ),
        "_values",
        "valid_from",
        coalesce("valid_to", next_start).alias("valid_to"),
        "n_updates",
        "_slice",
        (
            (is_first_key & (col("_run") == 1))
            | (isnull("valid_to") & next_start.isNotNull())
        ).alias("_at_border"),
    )
    merged_versions = (
        partial_versions.filter("_at_border")
        .groupBy(key, "version_no", "_values")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "_slice").alias("valid_to"),
            F.sum("n_updates").alias("n_updates"),
        )
    )
    versions = (
        partial_versions.filter("NOT _at_border")
        .select(*merged_versions.columns)
        .union(merged_versions)
    )
    return versions.select(
        key, "version_no", "_values.*", "valid_from", "valid_to", "n_updates"
    )


def _runs_within_slices(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    w_slice = Window.partitionBy(key, "_slice")
    w_ordered = w_slice.orderBy(*order_by)
    values = col("_values")
    row_num = col("_place")
    change_time = col(order_by[0])
    return (
        df.select(key, *order_by, *tracked_cols)
        .distinct()
        .repartitionByRange(key, *order_by)
        .select(
            key,
            *order_by,
            struct(*tracked_cols).alias("_values"),
            spark_partition_id().alias("_slice"),
        )
        .withColumns(
            {
                "_place": row_number().over(w_ordered),
                "_size": count("*").over(w_slice),
                "_starts_run": ~lag(values).over(w_ordered).eqNullSafe(values),
            }
        )
        .filter("_starts_run")
        .select(
            key,
            "_slice",
            values,
            row_number().over(w_ordered).alias("_run"),
            change_time.alias("valid_from"),
            lead(change_time).over(w_ordered).alias("valid_to"),
            (coalesce(lead(row_num).over(w_ordered), col("_size") + 1) - row_num).alias(
                "n_updates"
            ),
        )
    )


def _slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return one row per slice with its first key's version offset and the next slice's first key and start time."""
    run = struct(col(key).alias("key"), "_run", "_values", "valid_from")
    boundary_runs = runs.groupBy("_slice").agg(
        F.min(run).alias("first"), F.max(run).alias("last")
    )
    first_run = col("first")
    prev_run = col("previous")
    next_run = col("following")
    window = Window.orderBy("_slice")
    is_continuation = prev_run["_values"].eqNullSafe(first_run["_values"]).cast("int")
    n_prev_versions = when(
        prev_run["key"] == first_run["key"], prev_run["_run"] - is_continuation
    ).otherwise(0)
    adjacent_runs = {
        "previous": lag("last").over(window),
        "following": lead(first_run).over(window),
    }
    return boundary_runs.withColumns(adjacent_runs).select(
        "_slice",
        first_run["key"].alias("_first_key"),
        F.sum(n_prev_versions)
        .over(Window.partitionBy(first_run["key"]).orderBy("_slice"))
        .alias("_versions_before"),
        next_run["key"].alias("_next_key"),
        next_run["valid_from"].alias("_next_from"),
    )
