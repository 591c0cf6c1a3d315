"""Tables derived from each customer's latest record. Late updates are always accepted, so there is no watermark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from clientela.operators.changes import latest_per_key
from clientela.operators.columns import nan_as_null
from clientela.operators.summaries import COUNT_COLUMN, sum_by
from clientela.plans.updates.stored_customers import (
    CURATED_UPDATES_SCHEMA,
    curate_updates,
)
from clientela.schema import UPDATE_ORDER, UPDATES_SCHEMA, nullable
from clientela.sinks.latest_table import MergeOnReadTable
from clientela.sinks.stored_table import StoredTable
from clientela.streaming.runner import replay_updates, start_stream
from clientela.workspace import checkpoint, new_folder_path, run_concurrently

_RECORD_SCHEMA = StructType(
    [field for field in UPDATES_SCHEMA if field.name != "received_at"]
)
_CONTRIBUTION_SCHEMA = StructType(
    [
        CURATED_UPDATES_SCHEMA[name]
        for name in (
            "ID",
            *UPDATE_ORDER,
            "is_complete",
            "Educacao",
            "ValorGastoVinho",
            "GastoTotal",
        )
    ]
)
_WINE_HISTOGRAM_SCHEMA = nullable(
    ("Educacao", StringType()),
    ("ValorGastoVinho", IntegerType()),
    (COUNT_COLUMN, LongType()),
    ("GastoTotal", LongType()),
)
_WINE_PROFILE_SCHEMA = nullable(
    ("Educacao", StringType()),
    (COUNT_COLUMN, LongType()),
    ("GastoTotal", LongType()),
    ("wine_sum", LongType()),
    ("wine_max", IntegerType()),
    ("wine_min", IntegerType()),
    ("wine_avg", DoubleType()),
)


def current_customers(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table holding the latest record for each customer."""
    return MergeOnReadTable(
        StoredTable(spark, f"{output}/customers", _RECORD_SCHEMA), "id", UPDATE_ORDER
    )


def start_current_customers(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts updates into :func:`current_customers`."""
    valid_updates = nan_as_null(updates.filter(isnotnull("id")))
    return start_stream(
        valid_updates,
        output,
        current_customers(updates.sparkSession, output).merge,
        interval,
    )


def stream_latest_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the updates into the current customers table and return its rows."""
    output = output or new_folder_path(spark, "current")
    start_current_customers(replay_updates(spark, data_dir), output).awaitTermination()
    return current_customers(spark, output).read()


def wine_profile(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of total and wine spend by education level, for customers whose latest record is complete."""
    return StoredTable(spark, f"{output}/profile", _WINE_PROFILE_SCHEMA)


def start_wine_profile(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update :func:`wine_profile` incrementally, without re-aggregating all customers.

    Superseded records must be retracted, which is not possible from a stored maximum. Instead, a histogram
    counts customers by education level and wine spend. Each batch subtracts its customers' old records
    from the histogram and adds their new ones, and the profile is computed from the result.
    """
    spark = updates.sparkSession
    contributions = MergeOnReadTable(
        StoredTable(spark, f"{output}/contributions", _CONTRIBUTION_SCHEMA),
        "ID",
        UPDATE_ORDER,
    )
    histogram = StoredTable(spark, f"{output}/histogram", _WINE_HISTOGRAM_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        # Commit the histogram first: its deltas depend on the stored contributions from before this batch.
        if not histogram.holds(label):
            old_records = checkpoint(
                contributions.read_keys(batch.select("ID").distinct())
            )
            new_records = latest_per_key(old_records.union(batch), "ID", UPDATE_ORDER)
            with_deltas = (
                histogram.read()
                .union(_to_histogram_deltas(old_records, -1))
                .union(_to_histogram_deltas(new_records, 1))
            )
            counts = with_deltas.transform(
                sum_by(["Educacao", "ValorGastoVinho"], COUNT_COLUMN, "GastoTotal")
            )
            histogram.replace(counts.filter(col(COUNT_COLUMN) > 0), label)
        write_profile = partial(
            wine_profile(spark, output).replace,
            _compute_wine_profile(histogram.read()),
            label,
        )
        run_concurrently(
            spark, [partial(contributions.merge, batch, label), write_profile]
        )

    return start_stream(
        curate_updates(updates).select(*_CONTRIBUTION_SCHEMA.names),
        output,
        process_batch,
        interval,
    )


def stream_spend_by_education(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the updates and return the wine spend profile by education level."""
    output = output or new_folder_path(spark, "wine-profile")
    start_wine_profile(replay_updates(spark, data_dir), output).awaitTermination()
    return wine_profile(spark, output).read()


def _to_histogram_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    complete = contributions.filter("is_complete")
    return complete.select(
        "Educacao", "ValorGastoVinho", lit(sign), col("GastoTotal") * sign
    )


def _compute_wine_profile(histogram: DataFrame) -> DataFrame:
    wine_spend = col("ValorGastoVinho")
    wine_sum = F.sum(wine_spend * col(COUNT_COLUMN))
    return histogram.groupBy("Educacao").agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        F.sum("GastoTotal").alias("GastoTotal"),
        wine_sum.alias("wine_sum"),
        F.max(wine_spend).alias("wine_max"),
        F.min(wine_spend).alias("wine_min"),
        (wine_sum / F.sum(COUNT_COLUMN)).alias("wine_avg"),
    )
