"""Intermediate results are written to the cluster's shared directory."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from clientela.workspace import run_concurrently, get_shared_folder, staged


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a SparkSession stub with a non-local (YARN) master."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_staged_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(3).coalesce(1)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.count() == 3 and file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_temporary_input_copies_are_deleted_on_application_exit(awkward_dir, tmp_path):
    script = f"""
from clientela.catalog import JOBS
from clientela.session import build_session
spark = build_session("local[2]", {{"spark.checkpoint.dir": "{tmp_path}/shared", "spark.sql.shuffle.partitions": "2"}})
assert JOBS["ingest_campaign_csv"](spark, "{awkward_dir}", "{tmp_path}/output").count()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert not [
        path
        for path in (tmp_path / "shared").iterdir()
        if path.name.startswith(("exports-", "staged-"))
    ]
