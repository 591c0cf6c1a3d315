"""Check that jobs using checkpoints return the same results after executor loss."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from clientela.catalog import JOBS
from tests.comparison import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["spend_rank_in_age_band", "customer_segment_history", "ingest_campaign_csv"],
)
def test_row_positions_remain_valid_after_executor_loss(
    as_if_large, awkward_dir, monkeypatch, name
):
    df_class = type(as_if_large.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(as_if_large)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    result_df = JOBS[name](as_if_large, awkward_dir)
    result_df.collect()
    simulate_executor_loss(as_if_large)
    assert_matches_sql(result_df, awkward_dir, name)
