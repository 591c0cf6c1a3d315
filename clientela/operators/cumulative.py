"""Running totals over a numeric sort key, and exact order statistics derived from them.

These operators work on histograms with one row per distinct value, so heavily skewed values cost
no more than any other. No group is ever sorted in a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    sequence,
    signum,
    struct,
    when,
    zeroifnull,
)

from clientela.functions.arithmetic import floor_div, ceil_div
from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint

# Values are binned into log-scale blocks, each 1/64 of a natural-log unit wide (about 1.6 percent).
# This requires no scan of the data and covers the full range of doubles with fewer than 100,000 blocks.
BLOCKS_PER_LOG_UNIT = 64


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    sum_cols: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each integer column in ``sum_cols``.

    ``<name>_before`` sums the group's preceding rows, sorted ascending by the numeric ``order_by`` and then
    by the tie-breakers in ``ties``. ``<name>_total`` sums the whole group. Each block of values is a separate
    window partition, seeded with an offset row that holds the sum of all preceding blocks.
    """
    binned_df = df.withColumns(
        {"_along": order_by, "_block": _log_block_id(order_by), "_is_row": lit(True)}
    )

    w_group = Window.partitionBy(*keys)
    w_preceding_blocks = w_group.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        binned_df.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            "_block",
            lit(False).alias("_is_row"),
            *(F.sum(name).over(w_group).alias(f"{name}_total") for name in sum_cols),
            *(
                zeroifnull(F.sum(name).over(w_preceding_blocks)).alias(name)
                for name in sum_cols
            ),
        )
    )

    w_preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", "_along", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": F.sum(name).over(w_preceding_rows) for name in sum_cols
    }
    group_totals = {
        f"{name}_total": F.max(f"{name}_total").over(w_preceding_rows)
        for name in sum_cols
    }
    return (
        binned_df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(prefix_sums | group_totals)
        .filter("_is_row")
        .drop("_along", "_block", "_is_row")
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return cumulative counts per group and distinct value of ``value_col``, which must have no missing values.

    ``n`` is the value's row count, ``n_before`` the number of rows that sort before it and ``n_total`` the group size.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    return running_totals(
        histogram, keys, -col(value_col) if descending else col(value_col), ["n"]
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's size ``n_rows`` and its exact values at the given ranks, in ascending sort order.

    Each function in ``rank_fns`` maps the group size to a 1-based rank. The first pass counts the rows
    per block of values, so that the second shuffles only the blocks containing a requested rank.
    """
    binned_df = df.select(
        *keys, value_col, _log_block_id(col(value_col)).alias("_block")
    )
    count = col("count")
    w_group = Window.partitionBy(*keys)
    n_rows = F.sum(count).over(w_group)
    block_offset = F.sum(count).over(w_group.orderBy("_block")) - count
    target_blocks = (
        binned_df.groupBy(*keys, "_block")
        .count()
        .withColumns(
            {"n_rows": n_rows}
            | {
                name: rank_fn(n_rows) - block_offset
                for name, rank_fn in rank_fns.items()
            }
        )
        .filter(exists(array(*rank_fns), lambda rank: rank.between(1, count)))
        .drop("count")
    )

    counts = (
        join_lookup(binned_df, target_blocks, [*keys, "_block"])
        .groupBy(*target_blocks.columns, value_col)
        .count()
    )
    value_offset = (
        F.sum(count).over(Window.partitionBy(*keys, "_block").orderBy(value_col))
        - count
    )
    stats = {
        name: when((col(name) - value_offset).between(1, count), col(value_col))
        for name in rank_fns
    }
    return (
        counts.withColumns(stats)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("n_rows", *rank_fns)))
    )


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_rows`` and the exact ``median`` per group, averaging the two middle values for even-sized groups."""
    rank_fns = {"low": lambda n: ceil_div(n, 2), "high": lambda n: floor_div(n, 2) + 1}
    median = (col("low").cast("double") + col("high").cast("double")) / 2
    return order_statistics(df, keys, value_col, rank_fns).select(
        *keys, "n_rows", median.alias("median")
    )


def quartiles(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_rows`` and the exact nearest-rank quartiles ``q1`` and ``q3`` per group."""
    rank_fns = {"q1": lambda n: ceil_div(n, 4), "q3": lambda n: ceil_div(n * 3, 4)}
    return order_statistics(df, keys, value_col, rank_fns)


def ntile_counts(
    df: DataFrame, value_col: str, n_tiles: int, descending: bool = False
) -> DataFrame:
    """Split the sorted rows into ``n_tiles`` equal-sized tiles and return the row count ``n`` per ``tile`` and value.

    Tiles are numbered from 1. Rows of a value that spans a tile boundary are split between those tiles.
    """
    start = col("n_before")
    total = col("n_total")
    tile = col("tile")
    end = start + col("n")
    spanned_tiles = sequence(
        floor_div(start * n_tiles, total) + 1, floor_div((end - 1) * n_tiles, total) + 1
    )
    n_in_tile = least(end, ceil_div(tile * total, n_tiles)) - greatest(
        start, ceil_div((tile - 1) * total, n_tiles)
    )
    return (
        cumulative_counts(df, [], value_col, descending)
        .withColumn("tile", explode(spanned_tiles))
        .select(tile.cast("int"), value_col, n_in_tile.alias("n"))
    )


def with_tile_scores(
    df: DataFrame, measures: Mapping[str, Column], n_tiles: int
) -> DataFrame:
    """Add a quantile score from 1 to ``n_tiles`` per integer measure, based on the fraction of rows strictly below it.

    Equal values get equal scores. Only each score's minimum value is collected to the driver, so the rows
    themselves are scored in a plain scan without a shuffle.
    """
    measures = {name: measure.cast("bigint") for name, measure in measures.items()}
    measures_df = df.select(
        *(measure.alias(name) for name, measure in measures.items())
    )
    score = floor_div(col("n_before") * n_tiles, col("n_total")) + 1
    cutoffs = (
        cumulative_counts(
            measures_df.unpivot([], None, "measure", "value"), ["measure"], "value"
        )
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        cutoffs_desc = sorted(
            ((row.least, row.score) for row in cutoffs if row.measure == name),
            reverse=True,
        )
        return coalesce(
            *(when(measures[name] >= cutoff, score) for cutoff, score in cutoffs_desc),
            lit(1),
        )

    return df.withColumns({name: build_score_expr(name) for name in measures})


def range_totals(
    df: DataFrame, ranges: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the rows of ``df`` that fall in each of ``ranges``, which may overlap.

    ``df`` has ``key``, a numeric ``value`` and ``sum_cols``. ``ranges`` has distinct rows with ``key``,
    an inclusive ``lower_bound`` and an exclusive ``upper_bound``. A null bound means unbounded, and a
    range with NaN or reversed bounds is empty. Each sum is the running total at the upper bound minus
    the running total at the lower bound, which avoids the row explosion of a range join.
    """
    infinity = lit(float("inf"))
    lower = coalesce("lower_bound", -infinity)
    upper = coalesce("upper_bound", infinity)
    sign = when((lower <= upper) & ~isnan(upper), 1).otherwise(0)

    def make_bound(value: Column, weight: Column, tie_breaker: Column) -> Column:
        return struct(
            nanvl(value, infinity).alias("value"),
            weight.alias("_weight"),
            tie_breaker.alias("_tie"),
        )

    # Bounds sort before rows with the same value, except that a null upper bound sorts last, even after infinity.
    upper_tie = when(isnull("upper_bound"), 1).otherwise(-1)
    bounds = ranges.select(
        "*",
        inline(
            array(make_bound(lower, -sign, lit(-1)), make_bound(upper, sign, upper_tie))
        ),
    )
    histogram = (
        df.groupBy(key, col("value").cast("double").alias("value"))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn("_tie", lit(0))
    )
    combined_df = checkpoint(histogram.unionByName(bounds, allowMissingColumns=True))
    return (
        running_totals(combined_df, [key], col("value"), sum_cols, ties=["_tie"])
        .filter(col("_tie") != 0)
        .groupBy(*ranges.columns)
        .agg(
            *(
                F.sum(col(f"{name}_before") * col("_weight")).alias(name)
                for name in sum_cols
            )
        )
    )


def _log_block_id(value: Column) -> Column:
    double_value = value.cast("double")
    return floor(
        signum(double_value) * log1p(F.abs(double_value)) * BLOCKS_PER_LOG_UNIT
    )
