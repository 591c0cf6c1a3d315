"""Clustering, lookalike matching and regression analysis of customer spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expm1

from clientela.functions.arithmetic import clipped_log1p, row_total
from clientela.functions.missing import is_finite
from clientela.operators.columns import literal_table
from clientela.operators.kmeans import cluster
from clientela.operators.moments import correlations, least_squares
from clientela.operators.neighbours import nearest_neighbours
from clientela.plans.curation.customers import complete_customers
from clientela.schema import AMOUNT_COLUMNS, MEASURE_COLUMNS
from clientela.workspace import checkpoint

SPEND_PREDICTORS = ("income", "kidhome", "teenhome", "recency", "numwebvisitsmonth")


def build_spending_features(customers: DataFrame) -> DataFrame:
    """Return one checkpointed row per id with the log of its maximum spend per product group and a response flag.

    The log scale makes a doubling of spend the same distance for low and high spenders.
    """
    log_amounts = (clipped_log1p(F.max(name)).alias(name) for name in AMOUNT_COLUMNS)
    return checkpoint(
        customers.groupBy("id").agg(
            *log_amounts, bool_or(col("response") == 1).alias("responded")
        )
    )


def spend_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Return each customer's segment, numbered by ascending spend, and their distance to its centroid."""
    features = build_spending_features(complete_customers(spark, data_dir))
    return cluster(features, "id", AMOUNT_COLUMNS, n_segments).select(
        "id", "segment", "distance"
    )


def spend_segment_profiles(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Return the customer count, response rate and centroid amounts for each spending segment."""
    features = build_spending_features(complete_customers(spark, data_dir))
    return (
        cluster(features, "id", AMOUNT_COLUMNS, n_segments)
        .groupBy("segment")
        .agg(
            count("*").alias("n_ids"),
            avg(col("responded").cast("int")).alias("response_rate"),
            *(expm1(avg(name)).alias(f"typical_{name}") for name in AMOUNT_COLUMNS),
        )
    )


def lookalike_customers(
    spark: SparkSession, data_dir: str, slack: float = 1.15
) -> DataFrame:
    """Match each non-responder to a responder with similar spend. Close matches are good campaign targets.

    The search is approximate: a match is at most ``slack`` times as far away as the exact nearest neighbour.
    """
    features = build_spending_features(complete_customers(spark, data_dir))
    matches = nearest_neighbours(
        features.filter("NOT responded"),
        features.filter("responded"),
        AMOUNT_COLUMNS,
        slack,
    )
    return matches.withColumnRenamed("target_id", "responder_id")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between income, household, spend and channel measures."""
    return correlations(
        complete_customers(spark, data_dir).filter(is_finite("income")),
        sorted(MEASURE_COLUMNS),
    )


def spend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total spend on income, children, teenagers, recency and site visits, and return the coefficients."""
    customers = complete_customers(spark, data_dir).filter(is_finite("income"))
    fit = least_squares(
        customers.withColumn("GastoTotal", row_total(AMOUNT_COLUMNS)),
        "GastoTotal",
        SPEND_PREDICTORS,
    )
    terms = [
        (term, coefficient, fit.n_rows, fit.r_squared)
        for term, coefficient in fit.coefficients.items()
    ]
    return literal_table(
        spark, "term string, coefficient double, n_rows bigint, r_squared double", terms
    )
