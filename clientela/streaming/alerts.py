"""Monitor the update stream for missing incomes and for existing customers duplicated under new ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from clientela.functions.arithmetic import percent
from clientela.functions.missing import is_complete, is_missing
from clientela.operators.changes import fingerprint
from clientela.operators.columns import drop_incomplete
from clientela.operators.duplicates import key_hash, set_singles_apart
from clientela.operators.grouping import aggregate_in_slices
from clientela.operators.joins import Lookup, join_lookup
from clientela.operators.summaries import sum_by
from clientela.schema import (
    ANALYSED_COLUMNS,
    CUSTOMERS_SCHEMA,
    PROFILE_COLUMNS,
    nullable,
)
from clientela.sinks.bucketed_table import BucketedTable
from clientela.sinks.stored_table import StoredTable
from clientela.sources.tables import read_customers
from clientela.streaming.runner import deduplicate_stream, replay_updates, start_stream
from clientela.vocabulary import MAX_MISSING_PCT
from clientela.workspace import checkpoint, checkpoint_with_metrics, new_folder_path

MAX_ALERT_PARTS = 16

_DAILY_COUNT_COLUMNS = ("n_updates", "n_missing", "n_late")
_DAILY_METRICS_SCHEMA = nullable(
    ("change_day", DateType()),
    *((name, LongType()) for name in _DAILY_COUNT_COLUMNS),
    ("pct_missing", DoubleType()),
    ("alert", BooleanType()),
)
_DUPLICATE_ALERTS_SCHEMA = nullable(
    ("update_id", LongType()),
    ("id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("twin_id", LongType()),
    ("n_twins", LongType()),
)


def daily_figures(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of total, missing-income and late (over 24h) updates per change date, with an alert flag."""
    return StoredTable(spark, f"{output}/daily_figures", _DAILY_METRICS_SCHEMA)


def start_income_monitor(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Keep :func:`daily_figures` up to date. Count each message once by event date, however late it arrives."""
    table = daily_figures(updates.sparkSession, output)
    messages = updates.select(
        "update_id",
        col("changed_at").cast("date").alias("change_day"),
        is_missing(updates, "income").cast("int").alias("n_missing"),
        expr("int(received_at > changed_at + INTERVAL 24 HOURS)").alias("n_late"),
    )
    sum_by_day = sum_by(["change_day"], *_DAILY_COUNT_COLUMNS)
    n_updates = col("n_updates")
    n_missing = col("n_missing")
    alert_columns = {
        "pct_missing": percent(n_missing, n_updates),
        "alert": n_missing * 100 >= n_updates * MAX_MISSING_PCT,
    }

    def process_batch(batch: DataFrame, label: str) -> None:
        # Evaluate the batch even if the write is skipped after a restart, since that updates the state store.
        batch_counts = checkpoint(sum_by_day(batch.withColumn("n_updates", lit(1))))
        table.replace(
            sum_by_day(
                table.read().select(*batch_counts.columns).union(batch_counts)
            ).withColumns(alert_columns),
            label,
        )

    return start_stream(deduplicate_stream(messages), output, process_batch, interval)


def stream_missing_income_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the updates through the missing-income monitor and return the daily metrics."""
    output = output or new_folder_path(spark, "income-monitor")
    start_income_monitor(replay_updates(spark, data_dir), output).awaitTermination()
    return daily_figures(spark, output).read()


def twin_alerts(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of updates that duplicate an existing customer (``twin_id``) under an unknown id."""
    return StoredTable(
        spark, f"{output}/alerts", _DUPLICATE_ALERTS_SCHEMA, max_parts=MAX_ALERT_PARTS
    )


class KnownCustomers:
    """An index of the export's ids and profiles, bucketed so that each batch reads only the buckets it needs."""

    def __init__(self, spark: SparkSession, output: str):
        profile_schema = StructType(
            [
                *(CUSTOMERS_SCHEMA[name] for name in PROFILE_COLUMNS),
                *_DUPLICATE_ALERTS_SCHEMA[-2:],
            ]
        )
        self._ids = BucketedTable(
            StoredTable(spark, f"{output}/known_ids", CUSTOMERS_SCHEMA[:1]), ["id"]
        )
        self._profiles = BucketedTable(
            StoredTable(spark, f"{output}/known_profiles", profile_schema),
            PROFILE_COLUMNS,
        )

    def build(self, customers: DataFrame) -> None:
        """Index ``customers``, skipping the rebuild if the ids and profiles are unchanged."""
        profile_hash = when(
            is_complete(customers, ANALYSED_COLUMNS), key_hash(PROFILE_COLUMNS)
        )
        hashed = customers.select("id", profile_hash.alias("hash"))
        keys, metrics = checkpoint_with_metrics(
            hashed, rows=count("*"), label=fingerprint(hashed.columns)
        )
        n_rows, label = metrics["rows"], metrics["label"]
        self._ids.replace(keys.select("id").dropna().distinct(), n_rows, label)
        if not self._profiles.table.holds(label):
            complete = drop_incomplete(customers, ANALYSED_COLUMNS).select(
                *PROFILE_COLUMNS, "id"
            )
            duplicate_candidates, unique_rows = set_singles_apart(
                complete, PROFILE_COLUMNS, keys.select("hash").dropna()
            )
            aggregates = F.min("id").alias("twin_id"), count_distinct("id").alias(
                "n_twins"
            )
            unique_profiles = unique_rows.withColumnRenamed("id", "twin_id").withColumn(
                "n_twins", lit(1)
            )
            grouped_profiles = aggregate_in_slices(
                checkpoint(duplicate_candidates), PROFILE_COLUMNS, *aggregates
            )
            self._profiles.replace(
                unique_profiles.unionByName(grouped_profiles), n_rows, label
            )

    def find_twins(self, updates: DataFrame) -> DataFrame:
        """Return an alert for each update that has an unknown id but matches an indexed profile."""
        complete = checkpoint(
            drop_incomplete(updates, ANALYSED_COLUMNS).select(
                "update_id", "id", "changed_at", *PROFILE_COLUMNS
            )
        )
        ids = complete.select("id").distinct()
        known_ids = Lookup.of(ids).join_few(
            self._ids.read_around(complete), ["id"], "left_semi", hot_keys=False
        )
        new_id_updates = checkpoint(
            join_lookup(complete, known_ids, ["id"], "left_anti")
        )
        profiles = Lookup.of(new_id_updates.select(*PROFILE_COLUMNS).distinct())
        matches = profiles.join_few(
            self._profiles.read_around(new_id_updates),
            PROFILE_COLUMNS,
            "left_semi",
            hot_keys=False,
        )
        return (
            join_lookup(new_id_updates, matches, PROFILE_COLUMNS)
            .select(*_DUPLICATE_ALERTS_SCHEMA.names)
            .distinct()
        )


def start_duplicate_alerts(
    updates: DataFrame, customers: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append to :func:`twin_alerts`, alerting once per update even if its message is redelivered."""
    table = twin_alerts(updates.sparkSession, output)
    index = KnownCustomers(updates.sparkSession, output)
    index.build(customers)

    def process_batch(batch: DataFrame, label: str) -> None:
        alerts, id_range = checkpoint_with_metrics(
            index.find_twins(batch), first=F.min("update_id"), last=F.max("update_id")
        )
        # Update ids mostly increase, so Parquet min/max statistics let this filter skip nearly all earlier alerts.
        existing_alerts = table.read().filter(
            col("update_id").between(lit(id_range["first"]), lit(id_range["last"]))
        )
        table.append(alerts.join(existing_alerts, "update_id", "left_anti"), label)

    return start_stream(updates, output, process_batch, interval)


def stream_twin_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the update stream against the export and return alerts for existing customers under new ids."""
    output = output or new_folder_path(spark, "twin-alerts")
    start_duplicate_alerts(
        replay_updates(spark, data_dir), read_customers(spark, data_dir), output
    ).awaitTermination()
    return twin_alerts(spark, output).read()
