"""Build the contact list for the next campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from clientela.operators.columns import drop_incomplete, literal_table
from clientela.operators.regression import LinearModel
from clientela.plans.identity.twins import deduplicate_profiles
from clientela.plans.models.predictions import (
    fit_response_model,
    response_features,
    get_most_frequent_prices,
)
from clientela.plans.updates.stored_customers import upsert_customer_updates
from clientela.schema import ANALYSED_COLUMNS, nullable
from clientela.sinks.published import PublishedDataset
from clientela.sources.tables import read_customers
from clientela.workspace import new_folder_path, stage

_COEFFICIENTS_SCHEMA = nullable(
    ("feature", StringType()), ("mean", DoubleType()), ("weight", DoubleType())
)


def train_and_save_response_model(raw_customers: DataFrame, model_path: str) -> None:
    """Train the response model and save it to ``model_path``, overwriting any existing model."""
    coefficients = literal_table(
        raw_customers.sparkSession,
        _COEFFICIENTS_SCHEMA.toDDL(),
        fit_response_model(raw_customers).terms(),
    )
    PublishedDataset(
        raw_customers.sparkSession, model_path, _COEFFICIENTS_SCHEMA
    ).copy_from(coefficients)


def select_audience(
    customers: DataFrame, model_path: str, revenue: int, cost: int
) -> DataFrame:
    """Deduplicate customers and score them with the saved model.

    Returns one row per id with its ``score``, ``expected_profit`` and ``contact`` flag.
    """
    coefficients = (
        PublishedDataset(customers.sparkSession, model_path, _COEFFICIENTS_SCHEMA)
        .read()
        .collect()
    )
    model = LinearModel.from_terms(coefficients, response_features(), is_logistic=True)
    scored = model.predict(
        deduplicate_profiles(drop_incomplete(customers, ANALYSED_COLUMNS)), "score"
    )
    profit = col("score") * revenue - cost
    max_scores = stage(scored.groupBy("id").agg(F.max("score").alias("score")))
    return max_scores.withColumns({"expected_profit": profit, "contact": profit > 0})


def build_campaign_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the updated customers and overwrite ``contact_list`` with those whose expected profit is positive."""
    output = output or new_folder_path(spark, "audience")
    raw_customers = read_customers(spark, data_dir)
    train_and_save_response_model(raw_customers, f"{output}/model")
    current_customers = upsert_customer_updates(spark, data_dir, f"{output}/current")
    prices = get_most_frequent_prices(raw_customers)
    audience = select_audience(
        current_customers,
        f"{output}/model",
        prices["z_revenue"],
        prices["z_costcontact"],
    )
    contacts = audience.filter("contact").drop("contact")
    PublishedDataset(spark, f"{output}/contact_list", contacts.schema).copy_from(
        contacts
    )
    return audience
