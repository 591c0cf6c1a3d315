"""Approximate aggregations that scan the data once and shuffle mergeable sketches instead of values.

Each scan task produces one sketch per group. Sketches are merged in two stages, because a single
task could not handle the output of a million scan tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from clientela.functions.missing import nan_to_null
from clientela.operators.columns import literal_table
from clientela.workspace import checkpoint_with_metrics

MERGE_TASKS = 512

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error within 0.14 percent, at 99 percent confidence.
KLL_SIZE = 2048

# A frequent-items sketch of this size has a count error below 0.03 percent of the rows.
MAX_TRACKED_VALUES = 10_000


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count ``n_present`` and approximate distinct count ``n_distinct``."""
    values = [nan_to_null(df, name) for name in df.columns]
    hashes = df.select(
        *(when(isnotnull(value), xxhash64(value)) for value in values)
    ).toDF(*df.columns)
    column_sketches = arrays_zip(
        lit(df.columns).alias("field_name"),
        array(*map(count, df.columns)).alias("n_present"),
        array(*(hll_sketch_agg(name, HLL_PRECISION) for name in df.columns)).alias(
            "sketch"
        ),
    )
    default_rows = [(name, 0, None) for name in df.columns]
    return (
        _group_for_partial_merge(hashes)
        .agg(column_sketches.alias("columns"))
        .select(inline("columns"))
        .union(
            literal_table(
                df.sparkSession,
                "field_name string, n_present bigint, sketch binary",
                default_rows,
            )
        )
        .groupBy("field_name")
        .agg(
            F.sum("n_present").alias("n_present"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Return the value count ``n_rows`` and an observed value as ``estimate`` per group, measure and percentile."""
    sketches = (
        kll_sketch_agg_double(col(name).cast("double"), KLL_SIZE).alias(name)
        for name in measures
    )
    merged = (
        _group_for_partial_merge(df, *keys)
        .agg(*sketches)
        .unpivot(list(keys), list(measures), "measure_name", "sketch")
        .groupBy(*keys, "measure_name")
        .agg(kll_merge_agg_double("sketch").alias("sketch"))
        .withColumn("n_rows", kll_sketch_get_n_double("sketch"))
        .filter(col("n_rows") > 0)
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([level / 100 for level in levels])
    )
    per_level = arrays_zip(
        lit(list(levels)).alias("pct_level"), estimates.alias("estimate")
    )
    return merged.select(*keys, "measure_name", "n_rows", inline(per_level))


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return each column's non-null values, as strings, whose estimated ``share`` of all rows is at least ``min_share``."""
    return find_frequent_values_with_row_count(df, min_share)[0]


def find_frequent_values_with_row_count(
    df: DataFrame, min_share: float
) -> tuple[DataFrame, int]:
    """Return the result of :func:`find_frequent_values` and the exact row count from the same scan."""

    def build_top_k_aggregate(name: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(name), lit(MAX_TRACKED_VALUES), lit(MAX_TRACKED_VALUES)
        )
        return top_k.cast("array<struct<value_text:string,est_rows:bigint>>").alias(
            name
        )

    sketches = _group_for_partial_merge(df).agg(
        count("*").alias("_rows"), *map(build_top_k_aggregate, df.columns)
    )
    sketches, metrics = checkpoint_with_metrics(sketches, rows=F.sum("_rows"))
    frequent = (
        sketches.unpivot([], df.columns, "field_name", "tracked")
        .select("field_name", inline("tracked"))
        .groupBy("field_name", "value_text")
        .agg(F.sum("est_rows").alias("est_rows"))
        .withColumn("share", col("est_rows") / lit(metrics["rows"]))
        .filter(isnotnull("value_text") & (col("share") >= min_share))
    )
    return frequent, metrics["rows"] or 0


def estimate_rolling_distinct_counts(
    df: DataFrame, date_column: str, id_column: str, window_days: int
) -> DataFrame:
    """Estimate the daily, trailing-window and cumulative distinct id counts for each day.

    The windows run over one sketch per calendar day, regardless of the input row count.
    """
    daily = (
        _group_for_partial_merge(df, date_column)
        .agg(hll_sketch_agg(id_column, HLL_PRECISION).alias("sketch"))
        .groupBy(date_column)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    window = Window.orderBy(unix_date(date_column))
    union = hll_union_agg("sketch")
    return daily.select(
        date_column,
        hll_sketch_estimate("sketch").alias("ids_day"),
        hll_sketch_estimate(union.over(window.rangeBetween(1 - window_days, 0))).alias(
            f"ids_{window_days}_days"
        ),
        hll_sketch_estimate(union.over(window)).alias("ids_so_far"),
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    merge_task = pmod(spark_partition_id(), lit(MERGE_TASKS))
    return df.withColumn("_merge_task", merge_task).groupBy("_merge_task", *keys)
