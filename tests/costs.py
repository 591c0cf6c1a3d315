"""Helpers for measuring shuffle size, rows read and execution memory in a local session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run an action and return its result and the shuffle bytes written."""
    return _measure_counter_delta(spark, "shuffleBytesWritten", action)


def measure_rows_read(spark: SparkSession, action: Callable[[], T]) -> tuple[T, int]:
    """Run an action and return its result and the number of rows read from files."""
    return _measure_counter_delta(spark, "recordsRead", action)


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by one full shuffle of ``df``."""
    return measure_shuffle_bytes(
        df.sparkSession, df.repartition(8).write.format("noop").mode("append").save
    )[1]


def measure_peak_execution_memory(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Poll execution memory (sorts and aggregations) during an action and return the peak increase seen, in bytes."""
    memory_manager = spark._jvm.org.apache.spark.SparkEnv.get().memoryManager()
    peak = baseline = memory_manager.executionMemoryUsed()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not future.done():
            peak = max(peak, memory_manager.executionMemoryUsed())
        future.result()
    return peak - baseline


def _measure_counter_delta(
    spark: SparkSession, counter_name: str, action: Callable[[], T]
) -> tuple[T, int]:
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter(counter_name)
    baseline = counter.getCount()
    return action(), counter.getCount() - baseline
