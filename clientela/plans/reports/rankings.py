"""Customer ranking and scoring reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from clientela.functions.arithmetic import percent, row_total
from clientela.operators.cumulative import ntile_counts, with_tile_scores
from clientela.operators.ranking import number_rows, rank_descending, top_per_group
from clientela.operators.summaries import COUNT_COLUMN
from clientela.plans.curation.customers import complete_customers, curate_customers
from clientela.schema import AMOUNT_COLUMNS, CHANNEL_COLUMNS


def number_rows_in_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to customers within each age band. There is no ranking measure, so every rank is 1."""
    customers_df = curate_customers(spark, data_dir).select("ID", "FaixadeIdade")
    return number_rows(customers_df, ["FaixadeIdade"], "NLinhas").withColumn(
        "Ranking", lit(1).cast("bigint")
    )


def spend_rank_in_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's row number and dense rank by descending total spend within their age band."""
    spend_df = curate_customers(spark, data_dir).select(
        "ID", "FaixadeIdade", "GastoTotal"
    )
    return rank_descending(
        spend_df, ["FaixadeIdade"], "GastoTotal", ["ID"], "NLinhas", "Ranking"
    )


def top_spenders_per_segment(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top ``size`` spenders per marital status and education level, using each ID's maximum spend."""
    segment_cols = ["EstadoCivil", "Educacao"]
    max_spend_df = (
        curate_customers(spark, data_dir)
        .groupBy(*segment_cols, "ID")
        .agg(F.max("GastoTotal").alias("GastoTotal"))
    )
    top_spenders_df = top_per_group(
        max_spend_df, segment_cols, [desc("GastoTotal"), "ID"], size
    )
    return top_spenders_df.select(*segment_cols, "place", "ID", "GastoTotal")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores, from 1 (worst) to 5 (best)."""
    measures_df = complete_customers(spark, data_dir).select(
        "id",
        "recency",
        row_total(CHANNEL_COLUMNS, "int").alias("purchases"),
        row_total(AMOUNT_COLUMNS).alias("GastoTotal"),
    )
    score_exprs = {
        "r_score": -col("recency").cast("bigint"),
        "f_score": col("purchases"),
        "m_score": col("GastoTotal"),
    }
    return with_tile_scores(measures_df, score_exprs, 5)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and its cumulative share per customer decile, highest spenders first."""
    spend_df = curate_customers(spark, data_dir).select("GastoTotal")
    deciles_df = (
        ntile_counts(spend_df, "GastoTotal", 10, descending=True)
        .filter(col("n") > 0)
        .groupBy(col("tile").alias("decile"))
        .agg(
            F.sum("n").alias(COUNT_COLUMN),
            F.min("GastoTotal").alias("min_spend"),
            F.max("GastoTotal").alias("max_spend"),
            F.sum(col("GastoTotal") * col("n")).alias("spend"),
        )
    )
    running_window = Window.orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deciles_df.withColumn(
        "running_pct",
        percent(F.sum("spend").over(running_window), F.sum("spend").over(total_window)),
    )
