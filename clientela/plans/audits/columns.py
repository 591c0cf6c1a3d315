"""Exact column-level audits of the customer export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from clientela import schema
from clientela.functions.categories import translate_value
from clientela.functions.missing import is_complete, is_missing
from clientela.operators import profiling
from clientela.operators.columns import inline_rows
from clientela.operators.summaries import COUNT_COLUMN
from clientela.sources.tables import read_customers
from clientela.vocabulary import TRANSLATIONS


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and present values per analysed column, before any rows are dropped."""
    return profiling.missing_counts(
        read_customers(spark, data_dir).select(*schema.ANALYSED_COLUMNS)
    )


def audit_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constant columns, which can be excluded from the analysis."""
    return profiling.constant_columns(
        read_customers(spark, data_dir).select(*schema.CUSTOMERS_SCHEMA.names)
    )


def audit_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw education and marital status values alongside their translations, to reveal unmapped spellings."""
    field_name = col("field_name")
    value = col("value")
    translations = (
        when(field_name == name, translate_value(value, mapping))
        for name, mapping in TRANSLATIONS.items()
    )
    counts = profiling.value_counts(
        read_customers(spark, data_dir), schema.CATEGORY_COLUMNS
    )
    return counts.select(
        field_name,
        value.alias("raw_text"),
        coalesce(*translations).alias("translated_text"),
        COUNT_COLUMN,
    )


def audit_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns at each cleaning stage in one scan."""
    raw = read_customers(spark, data_dir)
    n_rows = count("*")
    n_complete = count_if(is_complete(raw, schema.ANALYSED_COLUMNS))
    stages = [
        ("raw", n_rows, len(raw.columns)),
        ("typed", n_rows, len(schema.TYPED_SCHEMA)),
        (
            "missing_income",
            count_if(is_missing(raw, "income")),
            len(schema.TYPED_SCHEMA),
        ),
        ("complete", n_complete, len(schema.TYPED_SCHEMA)),
        ("curated", n_complete, len(schema.CURATED_SCHEMA)),
    ]
    return raw.agg(inline_rows(["stage", "n_rows", "n_columns"], stages))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of missing columns, to show why cleaning drops rows."""
    return profiling.missing_patterns(
        read_customers(spark, data_dir).select(*schema.ANALYSED_COLUMNS)
    )


def dropped_rows_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean income, spend and purchases between the incomplete rows that cleaning drops and the rows it keeps."""
    raw = read_customers(spark, data_dir)
    return profiling.mean_shifts(
        raw, is_complete(raw, schema.ANALYSED_COLUMNS), schema.MEASURE_COLUMNS
    )
