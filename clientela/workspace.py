"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

MAX_CONCURRENT_ACTIONS = 8

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 100
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = Path(tempfile.mkdtemp(prefix="clientela-")).as_uri()
        _remove_on_exit(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder at a :func:`new_folder_path` that is deleted when the application exits."""
    folder = new_folder_path(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    _remove_on_exit(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for narrow rows that are read back in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch folder. Best for wide rows that are only partially read."""
    return _write_and_read(
        df, f"{create_scratch_folder(df.sparkSession, 'staged')}/rows", partition_by
    )


def stage_with_metrics(
    df: DataFrame, partition_by: Sequence[str] = (), **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`stage` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        partition_by,
    )
    return staged_df, observation.get


@contextmanager
def staged(df: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`stage`, and delete the staging folder when the block exits."""
    folder = new_folder_path(df.sparkSession, "staged")
    try:
        yield _write_and_read(df, folder, partition_by)
    finally:
        remove_owned_folder(df.sparkSession, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have named and created it in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def rename_owned_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder that the caller has just written to its final path, which must not exist yet."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"{source} could not be renamed to {destination}")


def as_pattern(location: str) -> str:
    """Escape glob characters in ``location``, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has under two splits per core. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


@contextmanager
def writing_unsorted(
    df: DataFrame, partition_by: Sequence[str]
) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks keep one file open per output partition instead of sorting by partition columns.

    The session config is changed only within the block, and only if it does not already set a limit on open files.
    """
    conf = df.sparkSession.conf
    needs_override = bool(partition_by) and conf.get(_OPEN_FILES_SETTING, None) is None
    if needs_override:
        conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield df.write.partitionBy(*partition_by)
    finally:
        if needs_override:
            conf.unset(_OPEN_FILES_SETTING)


def _write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    with writing_unsorted(df, partition_by) as writer:
        writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(as_pattern(folder))


def _remove_on_exit(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
