"""Reports on the top buyers in the store and site channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clientela.operators.ranking import first_page, sort_with_salt
from clientela.operators.summaries import COUNT_COLUMN, count_by
from clientela.plans.curation.customers import curate_customers
from clientela.vocabulary import HEAVY_SITE_PURCHASES
from clientela.workspace import checkpoint


def top_store_buyers_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose store purchases equal the global maximum, by education level."""
    counts, is_global_max = _purchase_counts(
        spark, data_dir, "Educacao", "ComprasEmLoja"
    )
    return counts.filter(is_global_max)


def heavy_site_buyers(
    spark: SparkSession, data_dir: str, more_than: int = HEAVY_SITE_PURCHASES
) -> DataFrame:
    """Return customers whose site purchases exceed ``more_than``, sorted by education."""
    return sort_with_salt(
        curate_customers(spark, data_dir).filter(col("ComprasPeloSite") > more_than),
        ["Educacao"],
    )


def heavy_site_buyers_preview(
    spark: SparkSession,
    data_dir: str,
    more_than: int = HEAVY_SITE_PURCHASES,
    size: int = 90,
) -> DataFrame:
    """Return a deterministic first page of heavy site buyers without a full sort."""
    return first_page(
        curate_customers(spark, data_dir).filter(col("ComprasPeloSite") > more_than),
        ["Educacao"],
        size,
    )


def heavy_site_buyers_by_age_band(
    spark: SparkSession, data_dir: str, more_than: int = HEAVY_SITE_PURCHASES
) -> DataFrame:
    """Count all customers, heavy site buyers and those at the global maximum of site purchases, by age band."""
    counts, is_global_max = _purchase_counts(
        spark, data_dir, "FaixadeIdade", "ComprasPeloSite"
    )

    def count_customers_if(condition: Column) -> Column:
        return F.sum(when(condition, col(COUNT_COLUMN)).otherwise(0))

    return counts.groupBy("FaixadeIdade").agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
        count_customers_if(col("ComprasPeloSite") > more_than).alias("n_heavy"),
        F.max("ComprasPeloSite").alias("max_site_purchases"),
        count_customers_if(is_global_max).alias("n_at_record"),
    )


def _purchase_counts(
    spark: SparkSession, data_dir: str, group_column: str, purchases_column: str
) -> tuple[DataFrame, Column]:
    """Return customer counts by group and purchase count, and a predicate for the global maximum, from one scan."""
    counts = checkpoint(
        curate_customers(spark, data_dir).transform(
            count_by(group_column, purchases_column)
        )
    )
    return counts, col(purchases_column) == counts.agg(F.max(purchases_column)).scalar()
