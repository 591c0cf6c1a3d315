"""Frequent itemset mining over a fixed list of boolean traits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from clientela.functions.names import names_where
from clientela.operators.summaries import COUNT_COLUMN
from clientela.workspace import checkpoint

MAX_TRAITS = 24
TRAITS_PER_STEP = 7


def frequent_itemsets(
    df: DataFrame,
    traits: Mapping[str, Column],
    count_conditions: Mapping[str, Column],
    min_support_pct: int,
) -> DataFrame:
    """Return every non-empty set of traits with a support of at least ``min_support_pct`` percent.

    Each itemset has its row count and one conditional count per entry of ``count_conditions``. A single
    scan counts the rows by trait bitmask. Those counts are then propagated to all subsets, a few traits
    at a time, at a cost that is independent of the number of input rows.
    """
    if len(traits) > MAX_TRAITS:
        raise ValueError(
            f"at most {MAX_TRAITS} traits can be combined, not {len(traits)}"
        )
    trait_bits = {name: 1 << index for index, name in enumerate(sorted(traits))}
    mask, removed = col("mask"), col("removed")
    row_mask = sum(
        when(traits[name], bit).otherwise(0) for name, bit in trait_bits.items()
    )
    itemsets = df.groupBy(row_mask.alias("mask")).agg(
        count("*").alias(COUNT_COLUMN),
        *(count_if(cond).alias(name) for name, cond in count_conditions.items()),
    )

    totals = [F.sum(name).alias(name) for name in (COUNT_COLUMN, *count_conditions)]
    for bit_offset in range(0, len(trait_bits), TRAITS_PER_STEP):
        removal_masks = sequence(
            lit(0),
            lit(((1 << TRAITS_PER_STEP) - 1) << bit_offset),
            lit(1 << bit_offset),
        )
        subsets = itemsets.withColumn("removed", explode(removal_masks)).filter(
            mask.bitwiseAND(removed) == removed
        )
        itemsets = subsets.groupBy((mask - removed).alias("mask")).agg(*totals)

    itemsets = checkpoint(itemsets)
    n_rows = itemsets.filter(mask == 0).select(COUNT_COLUMN).scalar()
    return itemsets.filter(
        (mask != 0) & (col(COUNT_COLUMN) * 100 >= n_rows * min_support_pct)
    ).select(
        names_where(
            {name: mask.bitwiseAND(bit) != 0 for name, bit in trait_bits.items()}
        ).alias("traits"),
        bit_count(mask).alias("n_traits"),
        COUNT_COLUMN,
        *count_conditions,
    )
