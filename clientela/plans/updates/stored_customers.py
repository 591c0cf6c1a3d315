"""Persisted customer tables that support incremental upserts without a full reload.

The export is loaded once, bucketed by ID. Each update batch atomically rewrites only the affected buckets.
Updates are ordered by change time, so batches may arrive late, more than once or out of order.
Writes are labelled with a fingerprint of their input, so reruns skip completed writes and detect changed input.
"""

import uuid
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, year
from pyspark.sql.types import BooleanType, StructField, StructType

from clientela.functions.missing import is_complete
from clientela.operators.changes import fingerprint
from clientela.operators.columns import nan_as_null
from clientela.plans.curation.customers import curate, enrich, to_portuguese
from clientela.schema import (
    ANALYSED_COLUMNS,
    CURATED_SCHEMA,
    CUSTOMERS_SCHEMA,
    UPDATE_ORDER,
    UPDATES_SCHEMA,
)
from clientela.sinks.bucketed_table import BucketedTable
from clientela.sinks.formats import ZSTD_PARQUET
from clientela.sinks.latest_table import MergeOnReadTable
from clientela.sinks.stored_table import StoredTable
from clientela.sources.tables import read_customers, read_updates
from clientela.workspace import new_folder_path, run_concurrently, staged

# Incomplete updates are excluded from reads, but stored so that an older update cannot take their place.
CURATED_UPDATES_SCHEMA = StructType(
    [
        *(UPDATES_SCHEMA[name] for name in UPDATE_ORDER),
        StructField("is_complete", BooleanType()),
        *CURATED_SCHEMA,
    ]
)


def curate_updates(updates_df: DataFrame) -> DataFrame:
    """Drop updates with a null ID and transform the rest to ``CURATED_UPDATES_SCHEMA``."""
    passthrough_cols = [*UPDATE_ORDER, "is_complete"]
    flagged_df = updates_df.filter(isnotnull("id")).withColumn(
        "is_complete", is_complete(updates_df, ANALYSED_COLUMNS)
    )
    return enrich(to_portuguese(flagged_df, passthrough_cols), passthrough_cols)


class RawCustomerTable:
    """The raw customer table at ``location``. Updates with a null ID are written to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        schema = StructType(
            [*CUSTOMERS_SCHEMA, *(UPDATES_SCHEMA[name] for name in UPDATE_ORDER)]
        )
        self._rows = BucketedTable(
            StoredTable(spark, f"{location}/customers", schema, ZSTD_PARQUET), ["id"]
        )
        self.quarantine = MergeOnReadTable(
            StoredTable(spark, f"{location}/quarantine", UPDATES_SCHEMA),
            "update_id",
            ["changed_at"],
        )

    def start(self, customers_df: DataFrame) -> None:
        """Initialise the table from an export, unless it was already initialised from the same data."""
        _start(self._rows, customers_df, nan_as_null)

    def apply(self, updates_df: DataFrame, label: str = "") -> None:
        """Upsert a batch of updates, skipping it if ``label`` was already applied."""
        quarantine_task = partial(
            self.quarantine.merge, updates_df.filter(isnull("id")), label
        )
        merge_task = partial(
            self._rows.merge,
            nan_as_null(updates_df.filter(isnotnull("id"))),
            UPDATE_ORDER,
            label,
        )
        run_concurrently(self._spark, [quarantine_task, merge_task])

    def read(self) -> DataFrame:
        """Return the current rows with their source ``update_id``, which is null for rows from the export."""
        return self._rows.read().drop("changed_at")


class CuratedCustomerTable:
    """The curated table at ``location``. Reads exclude customers whose latest record is incomplete."""

    def __init__(self, spark: SparkSession, location: str):
        self._rows = BucketedTable(
            StoredTable(spark, f"{location}/customers", CURATED_UPDATES_SCHEMA), ["ID"]
        )

    def start(
        self, customers_df: DataFrame, batch_labels: Collection[str] | None = None
    ) -> None:
        """Initialise the table if the export is new or an applied label is missing from ``batch_labels`` (when given)."""
        has_stale_batches = batch_labels is not None and not set(
            self._rows.table.labels()[1:]
        ) <= set(batch_labels)
        _start(
            self._rows,
            customers_df,
            lambda raw_df: curate(raw_df).withColumn("is_complete", lit(True)),
            has_stale_batches,
        )

    def apply(self, updates_df: DataFrame, label: str = "") -> None:
        """Curate and upsert a batch of raw updates, skipping it if ``label`` was already applied."""
        self._rows.merge(curate_updates(updates_df), UPDATE_ORDER, label)

    def read(self) -> DataFrame:
        return self._rows.read().filter("is_complete").select(*CURATED_SCHEMA.names)


def upsert_customer_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert updates into the persisted raw customer table and return its current rows."""
    table = RawCustomerTable(spark, output or new_folder_path(spark, "customers"))
    table.start(read_customers(spark, data_dir))
    updates_df = read_updates(spark, data_dir)
    table.apply(
        updates_df, updates_df.agg(fingerprint(UPDATES_SCHEMA.names)).first()[0]
    )
    return table.read()


def refresh_curated_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the curated table in monthly batches, resuming where an earlier run stopped.

    The table is rebuilt if the export or a previously applied batch has changed.
    """
    table = CuratedCustomerTable(spark, output or new_folder_path(spark, "curated"))
    updates_df = read_updates(spark, data_dir).withColumn(
        "month", year("received_at") * 100 + F.month("received_at")
    )
    with staged(updates_df, partition_by=["month"]) as staged_df:
        monthly_checksums = sorted(
            staged_df.groupBy("month").agg(fingerprint(UPDATES_SCHEMA.names)).collect()
        )
        batches = {
            f"{month}-{checksum}": staged_df.filter(col("month") == month)
            for month, checksum in monthly_checksums
        }
        table.start(read_customers(spark, data_dir), batches)
        for label, batch_df in batches.items():
            table.apply(batch_df, label)
    return table.read()


def _start(
    target: BucketedTable,
    export_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    force_rebuild: bool = False,
) -> None:
    n_rows, checksum = export_df.agg(
        count("*"), fingerprint(CUSTOMERS_SCHEMA.names)
    ).first()
    if force_rebuild or not any(
        label.startswith(f"export-{checksum}-") for label in target.table.labels()
    ):
        null_order_cols = {
            name: lit(None).cast(UPDATES_SCHEMA[name].dataType) for name in UPDATE_ORDER
        }
        target.replace(
            transform(export_df).withColumns(null_order_cols),
            n_rows,
            f"export-{checksum}-{uuid.uuid4().hex[:8]}",
        )
