"""Sorting, row numbering and ranking for tables with heavily skewed groups.

A window partitioned by age band would put half of all customers in one task. These operators let a
group span any number of partitions and exchange only small per-partition counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from clientela.operators.cumulative import running_totals
from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint

Order = Sequence[Column | str]


def sort_with_salt(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally, salting the sort key so that tied rows can be spread across partitions."""
    return df.orderBy(*order_by, F.hash(*df.columns), spark_partition_id())


def first_page(df: DataFrame, order_by: Sequence[str], page_size: int) -> DataFrame:
    """Return the first ``page_size`` rows with ``row_no``. The other columns break ties deterministically."""
    total_order = [*order_by, *(name for name in df.columns if name not in order_by)]
    page = df.orderBy(*total_order).limit(page_size)
    return page.select(
        F.row_number().over(Window.orderBy(*total_order)).alias("row_no"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``place``. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows into range partitions of roughly equal size, adding ``_slice`` (partition id) and ``_position``.

    Partitions follow the sort order, and positions are consecutive within each. The result is checkpointed
    because the range boundaries are sampled and would change on recomputation.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    return _checkpoint_with_positions(
        partitioned.sortWithinPartitions(*order_by).drop("_origin")
    )


def number_rows(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Number the rows of each group from 1, in no particular order.

    The rows are not shuffled as long as one offset per group and partition fits under the broadcast threshold.
    """
    indexed = _checkpoint_with_positions(df.sortWithinPartitions(*keys))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("_rows").over(preceding_window)) + 1 - col("_first")
    offsets = _runs(indexed, keys).select(*keys, "_slice", offset.alias("_shift"))
    numbered = join_lookup(indexed, offsets, [*keys, "_slice"], hot_keys=False)
    return numbered.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_column)
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    tiebreakers: Sequence[str],
    number_column: str,
    rank_column: str,
) -> DataFrame:
    """Add the row number and dense rank within each group, ordered by ``column`` descending.

    ``column`` must be numeric with no missing values. ``tiebreakers`` order the rows that share a rank.
    """
    indexed = sort_into_slices(df, [*keys, desc(column), *tiebreakers])
    is_first_run = (
        F.row_number().over(Window.partitionBy(*keys, column).orderBy("_slice")) == 1
    )
    runs = checkpoint(
        _runs(indexed, [*keys, column]).withColumn(
            "_values", is_first_run.cast("bigint")
        )
    )
    offsets = running_totals(
        runs, keys, -col(column), ["_rows", "_values"], ties=["_slice"]
    ).select(
        *keys,
        column,
        "_slice",
        (col("_rows_before") + 1 - col("_first")).alias("_shift"),
        (col("_values_before") + col("_values")).alias(rank_column),
    )
    ranked = join_lookup(indexed, offsets, [*keys, column, "_slice"])
    return ranked.select(
        *df.columns,
        (col("_position") + col("_shift")).alias(number_column),
        rank_column,
    )


def _checkpoint_with_positions(df: DataFrame) -> DataFrame:
    return checkpoint(
        df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def _runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the length and start position of each run of equal keys within a partition."""
    return df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
