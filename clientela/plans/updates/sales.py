"""Sales derived from the cumulative spend totals in point-of-sale customer updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from clientela.operators.changes import with_previous_values
from clientela.operators.columns import inline_rows
from clientela.schema import AMOUNT_COLUMNS, UPDATE_ORDER
from clientela.sources.tables import read_customers, read_updates


def daily_sales_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend increases, decreases, opening balances and distinct buyers per day and product group.

    A customer's first total is compared with their maximum in the export. If there is none, it is an opening balance.
    """
    updates_df = read_updates(spark, data_dir).filter(isnotnull("id"))
    baseline_df = (
        read_customers(spark, data_dir)
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in AMOUNT_COLUMNS))
    )
    product_exprs = (
        (name, col(name), col(name).cast("bigint") - col(f"previous_{name}"))
        for name in AMOUNT_COLUMNS
    )
    day = col("changed_at").cast("date").alias("change_day")
    delta = col("change")
    lagged_df = with_previous_values(
        updates_df, "id", UPDATE_ORDER, AMOUNT_COLUMNS, baseline_df
    )
    amounts_df = lagged_df.select(
        "id", day, inline_rows(["product", "amount", "change"], product_exprs)
    )
    return (
        amounts_df.dropna(subset="amount")
        .groupBy("change_day", "product")
        .agg(
            F.sum(greatest(delta, lit(0))).alias("sales"),
            F.sum(least(delta, lit(0))).alias("reductions"),
            F.sum(when(delta.isNull(), col("amount")).otherwise(0)).alias("opening"),
            count_distinct(when(delta > 0, col("id"))).alias("n_buyers"),
        )
    )
