"""Less destructive or more data-driven alternatives to the standard cleaning steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clientela import schema
from clientela.functions.dates import in_years
from clientela.functions.missing import is_finite
from clientela.operators.categories import collapse_rare, translate_with_table
from clientela.operators.repair import nullify_invalid_values, impute_with_median
from clientela.plans.curation.customers import read_complete_typed_customers
from clientela.sources.tables import read_customers, read_translations
from clientela.vocabulary import BIRTH_YEARS, INCOME_BANDS, OTHER, REGISTRATION_YEARS


def build_validation_rules() -> dict[str, Column]:
    """Map raw columns to the predicates that valid values satisfy. The ranges match the standard bands."""
    non_negative_columns = (
        "kidhome",
        "teenhome",
        "recency",
        *schema.AMOUNT_COLUMNS,
        *schema.ACTIVITY_COLUMNS,
    )
    return {
        "year_birth": col("year_birth").between(BIRTH_YEARS[0], BIRTH_YEARS[-1]),
        "income": is_finite("income") & (col("income") > INCOME_BANDS[0].lower),
        "dt_customer": in_years(col("dt_customer"), REGISTRATION_YEARS),
        **{name: expr(f"trim({name}) != ''") for name in schema.CATEGORY_COLUMNS},
        **{name: expr(f"{name} >= 0") for name in non_negative_columns},
        **{
            name: expr(f"{name} IN (0, 1)")
            for name in (*schema.CAMPAIGN_COLUMNS, "complain")
        },
    }


def blank_inconsistent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid values in the export with nulls, so that cleaning treats them as missing."""
    return nullify_invalid_values(
        read_customers(spark, data_dir).select(*schema.CUSTOMERS_SCHEMA.names),
        build_validation_rules(),
    )


def impute_income_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing income with the median for customers of the same education and marital status."""
    customers = read_customers(spark, data_dir).select(
        "id", *schema.CATEGORY_COLUMNS, "income"
    )
    return impute_with_median(customers, "income", schema.CATEGORY_COLUMNS).drop(
        "income"
    )


def collapse_rare_categories(
    spark: SparkSession, data_dir: str, min_pct: int = 1
) -> DataFrame:
    """Return each complete row's education and marital status, replacing infrequent values with Outros."""
    categories = ["Educacao", "Status_civil"]
    customers = read_complete_typed_customers(spark, data_dir).select("ID", *categories)
    return collapse_rare(customers, categories, min_pct, OTHER)


def translate_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's categories with their translations from the manually maintained lookup table."""
    customers = read_customers(spark, data_dir).select("id", *schema.CATEGORY_COLUMNS)
    target_columns = {
        name: schema.PORTUGUESE_NAMES[name] for name in schema.CATEGORY_COLUMNS
    }
    return translate_with_table(
        customers, read_translations(spark, data_dir), target_columns
    )
