"""Customer records to review before cleaning drops or relabels them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clientela.functions.categories import translate_value
from clientela.operators.profiling import missing_rows, missing_share_by
from clientela.operators.ranking import first_page, sort_with_salt
from clientela.operators.repair import find_outliers
from clientela.plans.curation.customers import (
    collapse_rare_statuses,
    read_complete_typed_customers,
    to_typed,
)
from clientela.sources.tables import read_customers
from clientela.vocabulary import EDUCATION, OTHER, MAX_MISSING_PCT

_REVIEW_ORDER = ["Educacao", "Ano_nascimento"]


def missing_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with missing income, sorted by education and birth year."""
    return sort_with_salt(_read_missing_income_rows(spark, data_dir), _REVIEW_ORDER)


def missing_income_preview(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Return a deterministic first page of customers with missing income."""
    return first_page(_read_missing_income_rows(spark, data_dir), _REVIEW_ORDER, size)


def missing_income_share_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rows with missing income per marital status, and whether it is low enough to drop them."""
    shares = missing_share_by(
        to_typed(read_customers(spark, data_dir)), ["Status_civil"], "Renda_familiar"
    )
    is_below_threshold = col("n_missing") * 100 < col("n_rows") * MAX_MISSING_PCT
    return shares.withColumn(f"under_{MAX_MISSING_PCT}_pct", is_below_threshold)


def other_status_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows whose marital status maps to Outros."""
    customers = read_complete_typed_customers(spark, data_dir)
    status = col("Status_civil")
    return customers.withColumn("Status_civil", collapse_rare_statuses(status)).filter(
        status == OTHER
    )


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose income lies far outside the interquartile range for their education level."""
    education = translate_value(col("education"), EDUCATION).alias("Educacao")
    return find_outliers(
        read_customers(spark, data_dir).select("id", education, "income"),
        "income",
        ["Educacao"],
    )


def _read_missing_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_typed(missing_rows(read_customers(spark, data_dir), "income")).drop(
        "Renda_familiar"
    )
