"""Subgroup discovery: find segments, defined by a few conditions, whose mean outcome differs significantly."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    greatest,
    least,
    lit,
    posexplode_outer,
    size,
    sqrt,
    substring_index,
    transform,
    try_divide,
    when,
)

from clientela.operators.columns import inline_rows
from clientela.operators.ranking import top_per_group
from clientela.operators.summaries import COUNT_COLUMN
from clientela.workspace import checkpoint, ensure_min_partitions, stage

# Significance threshold in standard errors. It is high because thousands of segments are tested.
MIN_Z_SCORE = 4.0

_CONDITION_SEPARATOR = " = "


@dataclass(frozen=True)
class Outcome:
    """A numeric target. ``made_of`` lists its source attributes, which are excluded to avoid target leakage."""

    value: Column
    made_of: Collection[str] = ()


def find_significant_segments(
    df: DataFrame,
    attributes: Mapping[str, Column],
    outcomes: Mapping[str, Outcome],
    top_n: int,
    min_share: float,
    max_conditions: int = 2,
) -> DataFrame:
    """Return the ``top_n`` segments per outcome, each defined by up to ``max_conditions`` attribute values.

    To exclude redundant segments, the mean must lie outside the range spanned by the overall mean and the means
    of the parent segments (those with one condition removed). ``score`` is that margin in standard deviations
    times the square root of the segment's share, which favours segments large enough to act on. Only the best
    segment per attribute combination is kept. Null attribute values do not form conditions.
    """
    conditions = col("conditions")
    mean = col("mean")
    segments = checkpoint(
        _compute_segment_means(df, attributes, outcomes, min_share, max_conditions)
    )
    overall_stats = segments.filter(size(conditions) == 0).select(
        "outcome",
        col(COUNT_COLUMN).alias("overall_rows"),
        mean.alias("overall_mean"),
        sqrt(greatest(col("mean_square") - mean * mean, lit(0.0))).alias(
            "overall_deviation"
        ),
    )
    share = col(COUNT_COLUMN) / col("overall_rows")
    candidates = segments.join(overall_stats, "outcome").filter(share >= min_share)
    with_parent_means = (
        candidates.withColumn(
            "simpler",
            explode(
                transform(
                    conditions, lambda condition: array_remove(conditions, condition)
                )
            ),
        )
        .join(
            segments.select(
                "outcome", conditions.alias("simpler"), mean.alias("expected")
            ),
            ["outcome", "simpler"],
        )
        .groupBy(*candidates.columns)
        .agg(F.min("expected").alias("least"), F.max("expected").alias("most"))
        .withColumn(
            "attributes",
            transform(
                conditions,
                lambda condition: substring_index(condition, _CONDITION_SEPARATOR, 1),
            ),
        )
    )

    margin = greatest(
        mean - greatest("most", "overall_mean"), least("least", "overall_mean") - mean
    )
    effect_size = try_divide(margin, "overall_deviation")
    leakage_pairs = [
        f"{name}{_CONDITION_SEPARATOR}{attribute}"
        for name, outcome in outcomes.items()
        for attribute in outcome.made_of
    ]
    has_leakage = exists(
        "attributes",
        lambda attribute: concat_ws(_CONDITION_SEPARATOR, "outcome", attribute).isin(
            leakage_pairs
        ),
    )
    scored = with_parent_means.filter(
        ~has_leakage & (effect_size * sqrt(COUNT_COLUMN) >= MIN_Z_SCORE)
    ).select(
        "outcome",
        array_join(conditions, " and ").alias("segment"),
        when(mean > col("overall_mean"), "high").otherwise("low").alias("direction"),
        COUNT_COLUMN,
        (share * 100).alias("pct"),
        mean.alias("segment_mean"),
        "overall_mean",
        try_divide(mean, "overall_mean").alias("lift"),
        (effect_size * sqrt(share)).alias("score"),
        "attributes",
    )
    rank_order = [desc("score"), "segment"]
    deduplicated = top_per_group(scored, ["outcome", "attributes"], rank_order, 1).drop(
        "place", "attributes"
    )
    return top_per_group(deduplicated, ["outcome"], rank_order, top_n).select(
        "outcome", "place", *deduplicated.columns[1:]
    )


def _compute_segment_means(
    df: DataFrame,
    attributes: Mapping[str, Column],
    outcomes: Mapping[str, Outcome],
    min_share: float,
    max_conditions: int,
) -> DataFrame:
    """Compute the row count, mean and mean square per outcome and set of up to ``max_conditions`` conditions.

    Only conditions that match at least ``min_share`` of the rows can form a large enough segment, which bounds
    their number. They get ids starting at 1, and each row is exploded into its id combinations, padded with 0.
    """
    condition_columns = {
        f"condition_{index}": concat(
            lit(name + _CONDITION_SEPARATOR), value.cast("string")
        )
        for index, (name, value) in enumerate(attributes.items())
    }
    value_columns = {
        f"value_{index}": outcome.value.cast("double")
        for index, outcome in enumerate(outcomes.values())
    }
    rows = stage(
        df.select(
            *(
                column.alias(name)
                for name, column in (condition_columns | value_columns).items()
            )
        )
    )
    counts = (
        rows.select(explode(array(*condition_columns)).alias("condition"))
        .dropna()
        .groupBy("condition")
        .count()
    )
    labels = sorted(
        label
        for label, _ in counts.filter(
            col("count") >= min_share * rows.count()
        ).collect()
    )

    def encode_condition(column: str, attribute: str) -> Column:
        label_ids = (
            (label, index)
            for index, label in enumerate(labels, 1)
            if label.startswith(attribute + _CONDITION_SEPARATOR)
        )
        return coalesce(
            *(when(col(column) == label, index) for label, index in label_ids), lit(0)
        )

    condition_ids = array_append(
        array_remove(array(*map(encode_condition, condition_columns, attributes)), 0), 0
    )
    itemsets = ensure_min_partitions(
        rows.select(condition_ids.alias("rest"), *value_columns)
    )
    slots = [f"slot_{slot}" for slot in range(max_conditions)]
    for slot in slots:
        remaining_ids = F.slice(
            "rest", least(col("place") + 2, size("rest")), size("rest")
        )
        itemsets = (
            itemsets.select("*", posexplode_outer("rest").alias("place", slot))
            .withColumn("rest", remaining_ids)
            .drop("place")
        )
    means = (
        (name, avg(value), avg(col(value) * col(value)))
        for name, value in zip(outcomes, value_columns)
    )
    segment_stats = itemsets.groupBy(*slots).agg(
        count("*").alias(COUNT_COLUMN),
        inline_rows(["outcome", "mean", "mean_square"], means),
    )
    conditions = transform(
        array_remove(array(*slots), 0),
        lambda condition_id: lit(["", *labels])[condition_id],
    )
    return segment_stats.withColumn("conditions", conditions).drop(*slots)
