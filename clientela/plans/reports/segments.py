"""Multidimensional segmentation reports on customer counts and spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date, zeroifnull

from clientela.functions.arithmetic import percent, row_total
from clientela.operators.cube import cube_with_distinct_counts
from clientela.operators.cumulative import range_totals
from clientela.operators.duplicates import repeated_keys
from clientela.operators.summaries import COUNT_COLUMN, count_by
from clientela.plans.curation.customers import (
    complete_customers,
    curate,
    curate_customers,
)
from clientela.schema import AMOUNT_COLUMNS
from clientela.sources.tables import read_band_rules, read_customers

BANDED_MEASURES = ("year_birth", "income", "recency", "total_spend")
TREND_DAYS = 28
SPIKE_FACTOR = 3


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of customer counts, spend and campaign results by education, marital status, age and income band."""
    raw_df = read_customers(spark, data_dir)
    sum_exprs = {
        "GastoTotal": col("GastoTotal"),
        "CampanhasAceitas": col("CampanhasAceitas"),
        "n_responders": (col("Resposta") == 1).cast("int"),
    }
    duplicate_ids = repeated_keys(raw_df.select(col("id").alias("ID")), "ID")
    return cube_with_distinct_counts(
        curate(raw_df),
        ["Educacao", "EstadoCivil", "FaixadeIdade", "FaixaSalarial"],
        sum_exprs,
        duplicate_ids,
    )


def count_by_custom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and sum spend per band in the analyst-defined rules table. Bands may overlap or leave gaps."""
    total_spend = row_total(AMOUNT_COLUMNS)
    measure_cols = [col(name).cast("double").alias(name) for name in BANDED_MEASURES]
    unpivoted_df = (
        complete_customers(spark, data_dir)
        .withColumns(
            {
                "total_spend": total_spend,
                "GastoTotal": total_spend,
                COUNT_COLUMN: lit(1),
            }
        )
        .unpivot([COUNT_COLUMN, "GastoTotal"], measure_cols, "measure_name", "value")
    )
    totals_df = range_totals(
        unpivoted_df,
        read_band_rules(spark, data_dir),
        "measure_name",
        [COUNT_COLUMN, "GastoTotal"],
    )
    return totals_df.select(
        "rule_id", "scheme_name", "band_label", COUNT_COLUMN, "GastoTotal"
    )


def product_mix_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per product group for households with and without children or teenagers."""
    household_flags = (col("kidhome") > 0).alias("has_kids"), (
        col("teenhome") > 0
    ).alias("has_teens")
    spend = col("spend")
    return (
        complete_customers(spark, data_dir)
        .groupBy(*household_flags)
        .agg(
            count("*").alias(COUNT_COLUMN),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
        )
        .withColumn("all_spend", row_total(AMOUNT_COLUMNS))
        .unpivot(
            ["has_kids", "has_teens", COUNT_COLUMN, "all_spend"],
            list(AMOUNT_COLUMNS),
            "product",
            "spend",
        )
        .withColumns(
            {
                "mean_spend": spend / col(COUNT_COLUMN),
                "pct": percent(spend, col("all_spend")),
            }
        )
        .select(
            "has_kids", "has_teens", "product", COUNT_COLUMN, spend, "mean_spend", "pct"
        )
    )


def registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily registrations with a running total, the mean of the preceding four weeks and a spike flag.

    The unpartitioned windows process one row per calendar day, regardless of the number of customers.
    """
    date_window = Window.orderBy(unix_date("Data_cadastro"))
    trailing_total = zeroifnull(
        F.sum(COUNT_COLUMN).over(date_window.rangeBetween(-TREND_DAYS, -1))
    )
    daily_counts_df = curate_customers(spark, data_dir).transform(
        count_by("Data_cadastro")
    )
    return daily_counts_df.withColumns(
        {
            "running_total": F.sum(COUNT_COLUMN).over(date_window),
            "prior_mean": trailing_total / TREND_DAYS,
            "is_spike": (trailing_total > 0)
            & (col(COUNT_COLUMN) * TREND_DAYS > trailing_total * SPIKE_FACTOR),
        }
    )
