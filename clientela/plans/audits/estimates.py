"""Low-cost approximate profiling of very large exports using sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from clientela.functions.missing import is_finite
from clientela.operators import sketches
from clientela.operators.summaries import COUNT_COLUMN
from clientela.plans.curation.customers import curate_customers
from clientela.schema import CUSTOMERS_SCHEMA
from clientela.sources.tables import read_customers


def approx_distinct_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.estimate_distinct_counts(
        read_customers(spark, data_dir).select(*CUSTOMERS_SCHEMA.names)
    )


def approx_quantiles_by_education(
    spark: SparkSession, data_dir: str, levels: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate income and total spend percentiles per education level, to help choose band boundaries."""
    curated = curate_customers(spark, data_dir)
    estimates = sketches.estimate_quantiles(
        curated, ["Educacao"], ["RendaFamiliar", "GastoTotal"], levels
    )
    return estimates.select(
        "Educacao",
        "measure_name",
        "pct_level",
        col("n_rows").alias(COUNT_COLUMN),
        "estimate",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find incomes (rounded down), birth years and registration dates frequent enough to suggest form defaults.

    The default ``min_share`` allows for sketch error, so no value in at least 0.5 percent of the rows is missed.
    """
    income = col("income").cast("double")
    # Doubles of magnitude 2**53 or more are already integers, and `floor` would clamp to the bigint range.
    floored_income = when(F.abs(income) < 2**53, floor(income).cast("double")).when(
        is_finite(income), income
    )
    values = read_customers(spark, data_dir).select(
        floored_income.alias("income"), "year_birth", "dt_customer"
    )
    frequent = sketches.find_frequent_values(values, min_share).drop("share")
    rows = [
        (name, str(int(float(text))) if name == "income" else text, n)
        for name, text, n in frequent.collect()
    ]
    return spark.createDataFrame(rows, frequent.schema)
