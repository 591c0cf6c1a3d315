"""End-to-end tests for the corpus jobs: SQL parity, CLI execution, and recovery from executor loss."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from clientela.crosscheck import expected_sql
from clientela.llm import queries
from clientela.llm.__main__ import main
from tests.comparison import assert_same_table
from tests.test_lost_executors import simulate_executor_loss


def test_near_duplicate_cli_output_matches_reference_sql(spark, sample_dir, tmp_path):
    main(["near_duplicate_documents", sample_dir, str(tmp_path / "classes")])
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(expected_sql("near_duplicate_documents")).to_arrow_table()
    assert_same_table(spark.read.parquet(str(tmp_path / "classes")).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        queries.documents_without_repeats,
        queries.document_shards,
        queries.packed_documents,
    ],
)
def test_executor_loss_between_steps_does_not_change_results(
    spark, sample_dir, monkeypatch, job
):
    expected = sorted(job(spark, sample_dir).collect())
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    result = job(spark, sample_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == expected


def test_jobs_run_without_package_installed_on_executors(
    sample_dir, tokenizer_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    script = f"""
import sys
sys.path.insert(0, "{Path(__file__).parents[2]}")
from clientela.llm.__main__ import _JOBS
from clientela.session import build_session
spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": "2"}})
assert all(job(spark, "{sample_dir}").collect() for job in _JOBS)
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
