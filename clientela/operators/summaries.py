"""Declarative grouped summaries that can be computed individually or together in one scan.

A summary is callable on a DataFrame: ``customers.transform(count_by("Educacao"))``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
)

from clientela.functions.arithmetic import percent
from clientela.workspace import checkpoint_with_metrics, stage

COUNT_COLUMN = "Qtd"

# Up to this many pre-aggregated rows are rolled up in a single task, which saves one shuffle per summary.
CELLS_PER_TASK = 500_000


@dataclass(frozen=True)
class Measure:
    """An aggregate that also merges its own partial results: a sum, a minimum or a maximum.

    Without a column, every row contributes 1.
    """

    combine: Callable[[Column | str], Column]
    column: str | None = None

    def over_rows(self) -> Column:
        return self.combine(self.column or lit(1))


ROW_COUNT = Measure(F.sum)


@dataclass(frozen=True)
class Summary:
    """A grouped aggregation with named measures and a post-processing step."""

    keys: Sequence[str]
    measures: Mapping[str, Measure]
    present: Callable[[DataFrame], DataFrame] = lambda groups: groups

    def __call__(self, df: DataFrame) -> DataFrame:
        measures = (
            measure.over_rows().alias(name) for name, measure in self.measures.items()
        )
        return self.present(df.groupBy(*self.keys).agg(*measures))


def count_by(*keys: str) -> Summary:
    """Build a summary that counts rows per group as ``Qtd``."""
    return Summary(keys, {COUNT_COLUMN: ROW_COUNT})


def share_by(*keys: str) -> Summary:
    """Build a summary of each group's row count ``Qtd`` and percentage of all rows ``pct``."""

    def with_share(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            "pct", percent(col(COUNT_COLUMN), grand_total(groups, COUNT_COLUMN))
        )

    return Summary(keys, {COUNT_COLUMN: ROW_COUNT}, with_share)


def sum_by(keys: Sequence[str], *columns: str, **aliases: str) -> Summary:
    """Build a summary that sums columns per group. Pass ``alias=column`` to rename an output column."""
    sources = {name: name for name in columns} | aliases
    return Summary(
        keys, {name: Measure(F.sum, source) for name, source in sources.items()}
    )


def profile_by(
    keys: Sequence[str], total_column: str, columns: Sequence[str]
) -> Summary:
    """Build a summary with one row per group and column: its sum, max, min and mean, and the sum of ``total_column``.

    The columns must not contain missing values.
    """
    statistics = {"sum": F.sum, "max": F.max, "min": F.min}
    measures = {COUNT_COLUMN: ROW_COUNT, total_column: Measure(F.sum, total_column)} | {
        f"{column}_{name}": Measure(combine, column)
        for column in columns
        for name, combine in statistics.items()
    }

    def unpivot_statistics(groups: DataFrame) -> DataFrame:
        profiles = (
            struct(
                lit(column).alias("measure_name"),
                *(
                    col(f"{column}_{name}").alias(f"measure_{name}")
                    for name in statistics
                ),
            )
            for column in columns
        )
        rows = groups.select(
            *keys, total_column, COUNT_COLUMN, inline(array(*profiles))
        )
        mean = try_divide("measure_sum", COUNT_COLUMN).alias("measure_avg")
        return rows.select(
            *keys,
            "measure_name",
            total_column,
            "measure_sum",
            "measure_max",
            "measure_min",
            mean,
        )

    return Summary(keys, measures, unpivot_statistics)


def grand_total(groups: DataFrame, column: str) -> Column:
    """Sum a column over all groups, as a scalar subquery that reuses their shuffle."""
    return groups.agg(F.sum(column)).scalar()


def compute_summaries(
    df: DataFrame, summaries: Mapping[str, Summary], grains: Sequence[Sequence[str]]
) -> dict[str, DataFrame]:
    """Compute multiple summaries from one scan of ``df``.

    Rows are pre-aggregated once to each of ``grains``. Every summary is then rolled up from the first grain
    that contains all its keys. Large pre-aggregates are staged partitioned by grain to allow partition pruning.
    """
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    measures = dict.fromkeys(
        measure
        for summary in summaries.values()
        for measure in summary.measures.values()
    )
    partial_columns = {
        measure: f"_partial_{index}" for index, measure in enumerate(measures)
    }
    grain_ids = {
        name: _grouping_id(keys, _find_grain(summary, grains))
        for name, summary in summaries.items()
    }
    aggregates = (
        measure.over_rows().alias(name) for measure, name in partial_columns.items()
    )
    grouped = df.groupingSets(grains, *keys).agg(
        grouping_id().alias("_grain"), *aggregates
    )
    partials, metrics = checkpoint_with_metrics(grouped, rows=count("*"))
    partials = (
        partials.coalesce(1)
        if metrics["rows"] <= CELLS_PER_TASK
        else stage(partials, partition_by=["_grain"])
    )

    def roll_up(name: str, summary: Summary) -> DataFrame:
        rollup_measures = {
            label: replace(measure, column=partial_columns[measure])
            for label, measure in summary.measures.items()
        }
        return replace(summary, measures=rollup_measures)(
            partials.filter(col("_grain") == grain_ids[name])
        )

    return {name: roll_up(name, summary) for name, summary in summaries.items()}


def _find_grain(summary: Summary, grains: Sequence[Sequence[str]]) -> Sequence[str]:
    for grain in grains:
        if set(summary.keys) <= set(grain):
            return grain
    raise ValueError(f"no grain has all of {', '.join(summary.keys)}")


def _grouping_id(keys: Sequence[str], grain: Sequence[str]) -> int:
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain)
