"""Detect and merge duplicate customer profiles, and report duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from clientela.functions.categories import translate_value
from clientela.operators.columns import nan_as_null
from clientela.operators.duplicates import key_conflicts, set_singles_apart, twin_groups
from clientela.operators.grouping import aggregate_in_slices
from clientela.plans.curation.customers import (
    collapse_rare_statuses,
    complete_customers,
)
from clientela.schema import (
    ANALYSED_COLUMNS,
    CATEGORY_COLUMNS,
    CUSTOMERS_SCHEMA,
    PROFILE_COLUMNS,
)
from clientela.sources.tables import read_customers
from clientela.vocabulary import EDUCATION, MARITAL_STATUS


def twin_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids whose cleaned data are equal in all but the latest response: probably one person."""
    cleaned = complete_customers(spark, data_dir).withColumns(
        {
            "education": translate_value(col("education"), EDUCATION),
            "marital_status": collapse_rare_statuses(
                translate_value(col("marital_status"), MARITAL_STATUS)
            ),
        }
    )
    response_differs = (F.min("response") != F.max("response")).alias(
        "response_differs"
    )
    return twin_groups(
        cleaned, "id", PROFILE_COLUMNS, CATEGORY_COLUMNS, response_differs
    ).select(
        "first_id",
        "last_id",
        col("education").alias("Educacao"),
        col("marital_status").alias("EstadoCivil"),
        "n_ids",
        "n_rows",
        "response_differs",
    )


def deduplicate_profiles(complete: DataFrame) -> DataFrame:
    """Return one row per distinct profile, with its minimum id, maximum response and row count."""
    aggregates = (
        F.min("id").alias("id"),
        F.max("response").alias("response"),
        count("*").alias("n_rows"),
    )
    duplicates, singletons = set_singles_apart(
        complete.select(*ANALYSED_COLUMNS), PROFILE_COLUMNS
    )
    return singletons.withColumn("n_rows", lit(1)).unionByName(
        aggregate_in_slices(duplicates, PROFILE_COLUMNS, *aggregates)
    )


def merge_twin_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by profile, keeping the smallest id, so that nobody is counted or contacted twice."""
    return deduplicate_profiles(complete_customers(spark, data_dir))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer ids and the columns in which their rows conflict."""
    customers_with_id = (
        read_customers(spark, data_dir)
        .select(*CUSTOMERS_SCHEMA.names)
        .filter(isnotnull("id"))
    )
    return key_conflicts(nan_as_null(customers_with_id), "id")
