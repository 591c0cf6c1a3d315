"""Shared helpers for reading, starting and deduplicating streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from clientela.schema import UPDATES_SCHEMA
from clientela.sources.tables import UPDATES_TABLE, table_path
from clientela.workspace import as_pattern, path_exists

# Cap the input per micro-batch so that a backlog is processed and committed incrementally.
BATCH_LIMIT = {"maxBytesPerTrigger": str(100 * 2**30)}

# RocksDB keeps state off-heap, and changelog checkpointing saves only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_update_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream customer updates from existing and new Parquet files at ``path``."""
    return (
        spark.readStream.schema(UPDATES_SCHEMA)
        .options(**(options or BATCH_LIMIT))
        .parquet(path)
    )


def replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates table in ``data_dir`` as a stream."""
    if not path_exists(spark, table_path(data_dir, UPDATES_TABLE)):
        raise FileNotFoundError(f"{data_dir} has no table {UPDATES_TABLE}")
    # A file stream accepts a single file only as a glob, so use braces to build one that matches just this name.
    return read_update_stream(
        spark, table_path(as_pattern(data_dir), "{" + UPDATES_TABLE + "}")
    )


def start_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch`` with a label that is stable if a restart replays the batch.

    With an ``interval`` such as '5 minutes' the stream keeps running; otherwise it processes the available
    data and stops. The checkpoint is stored under ``output`` so that it stays in sync with the tables
    there. State is stored in RocksDB unless the session configures another provider.
    """
    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(lambda batch, batch_id: process_batch(batch, f"batch-{batch_id}"))
    )
    # A query copies the session config on start, so these settings can be reverted immediately afterwards.
    unset_keys = [key for key in _STATE_SETTINGS if not conf.get(key, None)]
    for key in unset_keys:
        conf.set(key, _STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late its duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily repeated
    message does not cause skew. A row is new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")
