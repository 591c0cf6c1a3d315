"""Campaign acceptance reports. Only a flag of exactly 1 counts as an acceptance."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from clientela.operators.columns import inline_rows
from clientela.operators.itemsets import frequent_itemsets
from clientela.operators.summaries import COUNT_COLUMN
from clientela.plans.curation.customers import complete_customers, income_band
from clientela.schema import AMOUNT_COLUMNS, CAMPAIGN_COLUMNS, OFFER_COLUMNS

# Minimum spend for a customer to count as a buyer of a product group.
BUYER_SPEND_THRESHOLD = 100


def campaign_acceptance_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's acceptance rate per income band and its lift over that campaign's overall rate."""
    acceptance_counts = (
        complete_customers(spark, data_dir)
        .groupBy(income_band(col("income")).alias("FaixaSalarial"))
        .agg(
            count("*").alias(COUNT_COLUMN),
            *(count_if(col(name) == 1).alias(name) for name in CAMPAIGN_COLUMNS)
        )
        .unpivot(
            ["FaixaSalarial", COUNT_COLUMN],
            list(CAMPAIGN_COLUMNS),
            "campaign",
            "n_accepted",
        )
    )
    campaign_window = Window.partitionBy("campaign")
    rate = col("n_accepted") / col(COUNT_COLUMN)
    lift = try_divide(
        rate,
        F.sum("n_accepted").over(campaign_window)
        / F.sum(COUNT_COLUMN).over(campaign_window),
    )
    return acceptance_counts.select(
        "FaixaSalarial",
        "campaign",
        COUNT_COLUMN,
        "n_accepted",
        rate.alias("rate"),
        lift.alias("lift"),
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acceptance counts, Jaccard similarity and lift for each pair of campaigns."""
    accepted = {name: col(name) == 1 for name in sorted(CAMPAIGN_COLUMNS)}
    n_accepted = {name: count_if(flag) for name, flag in accepted.items()}
    n_rows = count("*")
    pairs = (
        (
            a,
            b,
            n_accepted[a],
            n_accepted[b],
            count_if(accepted[a] & accepted[b]),
            n_rows,
        )
        for a, b in combinations(accepted, 2)
    )
    pair_rows = inline_rows(
        ["campaign_a", "campaign_b", "n_a", "n_b", "n_both", "n"], pairs
    )
    counts = complete_customers(spark, data_dir).agg(pair_rows)
    n_a, n_b, n_both, n = (
        col(name).cast("double") for name in ("n_a", "n_b", "n_both", "n")
    )
    ratios = {
        "overlap_share": try_divide(n_both, n_a + n_b - n_both),
        "lift": try_divide(n_both * n, n_a * n_b),
    }
    return counts.withColumns(ratios).drop("n")


def frequent_trait_sets(
    spark: SparkSession, data_dir: str, min_pct: int = 1
) -> DataFrame:
    """Find frequent itemsets of household, purchase and campaign traits, with the response rate for each."""
    traits = {
        **{name: col(name) > 0 for name in ("kidhome", "teenhome")},
        **{name: col(name) >= BUYER_SPEND_THRESHOLD for name in AMOUNT_COLUMNS},
        **{name: col(name) == 1 for name in (*OFFER_COLUMNS, "complain")},
    }
    itemsets = frequent_itemsets(
        complete_customers(spark, data_dir),
        traits,
        {"n_responders": col("response") == 1},
        min_pct,
    )
    return itemsets.withColumn("response_rate", col("n_responders") / col(COUNT_COLUMN))
