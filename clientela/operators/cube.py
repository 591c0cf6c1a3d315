"""Cube aggregation with an exact distinct id count in every subtotal."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, isnull, when

from clientela.functions.names import names_where
from clientela.operators.joins import join_lookup
from clientela.operators.summaries import COUNT_COLUMN


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    duplicate_ids: DataFrame,
) -> DataFrame:
    """Compute the row count, distinct id count and sums of ``measures`` for every grouping set of ``dimensions``.

    ``grouped_by`` names the grouping set, which distinguishes a subtotal from a real null. ``duplicate_ids``
    has a single non-null id column and must include every id that occurs in multiple rows. All other rows
    have unique ids, so they are pre-aggregated before the cube is expanded; a distinct count inside the
    cube would shuffle every row once per grouping set.
    """
    (id_col,) = duplicate_ids.columns
    flagged_df = join_lookup(
        df, duplicate_ids.withColumn("_repeated", col(id_col)), [id_col], "left"
    )
    pre_agg = flagged_df.groupBy("_repeated", *dimensions).agg(
        F.count("*").alias(COUNT_COLUMN),
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )

    sizes = range(len(dimensions) + 1)
    subsets = [
        ["_repeated", *subset]
        for size in sizes
        for subset in combinations(dimensions, size)
    ]
    grouped_by = names_where({name: grouping(name) == 0 for name in dimensions})
    count, *totals = (F.sum(name).alias(name) for name in (COUNT_COLUMN, *measures))
    per_id = pre_agg.groupingSets(subsets, "_repeated", *dimensions).agg(
        grouped_by.alias("grouped_by"), count, *totals
    )

    grouping_label = when(col("grouped_by") == "", "total").otherwise(col("grouped_by"))
    n_ids = F.sum(when(isnull("_repeated"), col(COUNT_COLUMN)).otherwise(1))
    return per_id.groupBy(grouping_label.alias("grouped_by"), *dimensions).agg(
        count, n_ids.alias("n_ids"), *totals
    )
