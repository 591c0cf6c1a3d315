"""Customer change history and activity derived from updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct

from clientela.operators.changes import version_history
from clientela.operators.columns import drop_incomplete, nan_as_null
from clientela.operators.sketches import estimate_rolling_distinct_counts
from clientela.plans.curation.customers import income_band
from clientela.schema import CATEGORY_COLUMNS, UPDATE_ORDER
from clientela.sources.tables import read_customers, read_updates


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's education, marital status and income."""
    updates_df = nan_as_null(read_updates(spark, data_dir).filter(isnotnull("id")))
    return version_history(
        updates_df, "id", UPDATE_ORDER, [*CATEGORY_COLUMNS, "income"]
    )


def income_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updated customers by their income band in the export (null if missing) and their latest income band."""
    export_by_id = drop_incomplete(
        read_customers(spark, data_dir), ["id", "income"]
    ).groupBy("id")
    updates_by_id = drop_incomplete(
        read_updates(spark, data_dir), ["id", "income"]
    ).groupBy("id")
    before_df = export_by_id.agg(income_band(F.max("income")).alias("band_before"))
    after_df = updates_by_id.agg(
        income_band(max_by("income", struct(*UPDATE_ORDER))).alias("band_after")
    )
    return (
        after_df.join(before_df, "id", "left")
        .groupBy("band_before", "band_after")
        .agg(count("*").alias("n_ids"))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 28-day and cumulative distinct counts of updated customers."""
    updates_df = read_updates(spark, data_dir).filter(isnotnull("id"))
    return estimate_rolling_distinct_counts(
        updates_df.withColumn("change_day", col("changed_at").cast("date")),
        "change_day",
        "id",
        28,
    )
