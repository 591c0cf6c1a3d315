"""Helpers for distributing rows and models to Python tasks with bounded memory use."""

import io
import math
import operator
import pickle
import pkgutil
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from clientela.workspace import get_shuffle_partitions

# Minimum group size when splitting work, as a fraction of a full group, since each group has a fixed overhead.
MIN_GROUP_SHARE = 1 / 32

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

T = TypeVar("T")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    By default a batch of texts is 64 MB, and each core holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def choose_group_count(
    spark: SparkSession,
    size: int,
    group_size: int,
    smallest_share: float = MIN_GROUP_SHARE,
) -> int:
    """Choose a group count for ``size`` units of work, aiming to use all tasks with up to about ``group_size`` per group."""
    n_full_groups = size / group_size
    return max(
        1,
        math.ceil(n_full_groups),
        min(get_shuffle_partitions(spark), int(n_full_groups / smallest_share)),
    )


def assign_group(n_groups: int, *keys: str | Column) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed group id from 0 to ``n_groups - 1``."""
    return pmod(xxhash64(*keys), lit(n_groups)).cast("int")


def group_evenly(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id column, spreading groups evenly across tasks to avoid hash partitioning skew."""
    return df.repartitionById(
        min(n_groups, get_shuffle_partitions(df.sparkSession)), col(group_col)
    ).groupBy(group_col)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of data-independent size. Unlike a plain broadcast, this also serializes its class."""
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, cloudpickle.dumps(model))
    )


def broadcast_factory(spark: SparkSession, factory: Callable[[], object]) -> Broadcast:
    """Create a broadcast whose value is built by ``factory`` once per worker, so the driver never holds it."""
    pickled_factory = _CallOnUnpickle(pickle.loads, cloudpickle.dumps(factory))
    return spark.sparkContext.broadcast(_CallOnUnpickle(operator.call, pickled_factory))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], T]) -> T | None:
    """Run ``fit`` on a bounded sample in an executor and collect only the model. Return None for an empty sample."""

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        _ByReferencePickler(buffer).dump(fit(table))
        return pa.table({"model": [buffer.getvalue()]})

    models = sample.groupBy().applyInArrow(fit_and_serialize, "model binary").collect()
    return pickle.loads(models[0].model) if models else None


class _CallOnUnpickle:
    """Wrapper that unpickles to the result of ``function(*arguments)``."""

    def __init__(self, function: Callable, *arguments: object):
        self._call = function, arguments

    def __reduce__(self) -> tuple:
        return self._call


class _ByReferencePickler(pickle.Pickler):
    """Pickler that serializes this package's classes by reference, even in tasks that received them by value."""

    def reducer_override(self, value: object) -> tuple:
        if isinstance(value, type) and value.__module__.startswith(f"{__package__}."):
            return pkgutil.resolve_name, (f"{value.__module__}:{value.__name__}",)
        return NotImplemented
