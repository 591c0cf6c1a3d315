"""Data drift between incoming updates and the baseline export used by reports and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from clientela.operators.columns import inline_rows, nan_as_null
from clientela.operators.cumulative import running_totals
from clientela.schema import ANALYSED_COLUMNS, CATEGORY_COLUMNS, UPDATE_ORDER
from clientela.sources.tables import read_customers, read_updates
from clientela.workspace import stage

_FIELDS = [name for name in ANALYSED_COLUMNS if name != "id"]
_COUNT_COLUMNS = ("n_baseline", "n_delivery")


def monthly_update_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift (0 to 1) from the export per arrival month and column, using each customer's latest update that month.

    Uses the Kolmogorov-Smirnov distance for numbers and dates, and the total variation distance for categories.
    Both are computed from exact histograms, so rows are aggregated before any shuffle or sort.
    """
    month = trunc(col("received_at").cast("date"), "month").alias("delivery_month")
    updates_df = read_updates(spark, data_dir).filter(isnotnull("id"))
    latest_df = updates_df.groupBy(month, "id").agg(
        max_by(struct(*_FIELDS), struct(*UPDATE_ORDER)).alias("record")
    )
    update_hist_df = stage(
        _histogram(
            latest_df.select("delivery_month", "record.*"),
            "n_delivery",
            "delivery_month",
        )
    )
    months = lit(
        [
            month_start
            for (month_start,) in update_hist_df.select("delivery_month")
            .distinct()
            .collect()
        ]
    )
    baseline_hist_df = _histogram(read_customers(spark, data_dir), "n_baseline")
    monthly_baseline_df = baseline_hist_df.withColumn(
        "delivery_month", explode(months.cast("array<date>"))
    )

    group_cols = ["delivery_month", "field_name"]
    combined_df = (
        update_hist_df.unionByName(monthly_baseline_df, allowMissingColumns=True)
        .groupBy(*group_cols, "number", "text")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    # Categorical columns need only the totals, so their values can be hashed across blocks in any order.
    cumulative_df = running_totals(
        stage(combined_df),
        group_cols,
        coalesce("number", F.hash("text").cast("double")),
        _COUNT_COLUMNS,
    )

    def abs_frequency_diff(cumulative: bool) -> Column:
        counts = (
            col(name) + (col(f"{name}_before") if cumulative else 0)
            for name in _COUNT_COLUMNS
        )
        baseline_freq, update_freq = (
            try_divide(count, f"{name}_total")
            for count, name in zip(counts, _COUNT_COLUMNS)
        )
        return F.abs(baseline_freq - update_freq)

    drift = when(
        col("field_name").isin(*CATEGORY_COLUMNS), F.sum(abs_frequency_diff(False)) / 2
    ).otherwise(F.max(abs_frequency_diff(True)))
    return cumulative_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), drift.alias("drift")
    )


def _histogram(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    """Count rows per group, field and value (``number`` or ``text``). Missing values get a row with a zero count."""

    def unpivot_field(name: str) -> tuple[str, Column | None, Column | None]:
        if name in CATEGORY_COLUMNS:
            return name, None, col(name)
        return (
            name,
            (unix_date(name) if name == "dt_customer" else col(name)).cast("double"),
            None,
        )

    unpivoted_df = nan_as_null(df).select(
        *group_cols,
        inline_rows(["field_name", "number", "text"], map(unpivot_field, _FIELDS)),
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        (F.count("number") + F.count("text")).alias(count_col)
    )
