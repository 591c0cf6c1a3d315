"""Tests that merges shuffle only changed rows, apart from occasional file compaction."""

from functools import partial

from pyspark.sql.functions import col, lit, when

from clientela.operators.joins import BROADCAST_LIMIT_KEY
from clientela.plans.updates.stored_customers import (
    CuratedCustomerTable,
    RawCustomerTable,
    refresh_curated_customers,
)
from clientela.sinks import bucketed_table
from clientela.sources.tables import read_customers, read_updates
from clientela.workspace import checkpoint
from tests.builders import customer, make_random_customers, make_table_df, update
from tests.comparison import assert_matches_sql
from tests.costs import (
    measure_single_shuffle_bytes,
    measure_rows_read,
    measure_shuffle_bytes,
)
from tests.sessions import session_with


def test_update_batches_do_not_shuffle_unchanged_customers(
    tight, market_dir, export_bytes
):
    refreshed_df, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: refresh_curated_customers(tight, market_dir)
    )
    assert_matches_sql(refreshed_df, market_dir, "refresh_curated_customers")
    assert shuffle_bytes < export_bytes / 2


def test_each_batch_scans_stored_customers_about_once(spark, market_dir, tmp_path):
    table = CuratedCustomerTable(spark, str(tmp_path))
    ids = [row["id"] for row in make_random_customers(200)]
    table.start(read_customers(spark, market_dir))
    n_stored = table.read().count()
    for day in range(3):
        updates = [
            update(day * 1000 + i, customer_id, day)
            for i, customer_id in enumerate(ids[day * 50 :][:100])
        ]
        _, n_read = measure_rows_read(
            spark,
            partial(table.apply, make_table_df(spark, "customer_updates", updates)),
        )
        assert n_stored <= n_read < 1.1 * n_stored


def test_bucket_with_too_many_files_is_compacted(tight, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed_table, "MAX_FILES_PER_BUCKET", 3)
    table = RawCustomerTable(tight, str(tmp_path))
    table.start(make_table_df(tight, "campaign_customers", map(customer, range(400))))
    files_before = set(table.read().inputFiles())
    table.apply(make_table_df(tight, "customer_updates", [update(1, 7)]))
    files_after = set(table.read().inputFiles())
    assert (len(files_before - files_after), len(files_after - files_before)) == (4, 1)
    assert dict(table.read().select("id", "update_id").collect()) == dict.fromkeys(
        range(400)
    ) | {7: 1}


def test_first_batch_does_not_shuffle_export_with_many_partitions(
    tight, market_dir, export_bytes, tmp_path
):
    table = RawCustomerTable(tight, str(tmp_path))
    table.start(
        checkpoint(
            read_customers(tight, market_dir).repartition(
                bucketed_table.MAX_FILES_PER_BUCKET + 1
            )
        )
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        tight, lambda: table.apply(read_updates(tight, market_dir))
    )
    assert_matches_sql(table.read(), market_dir, "upsert_customer_updates")
    assert shuffle_bytes < export_bytes / 5


def test_first_batch_too_large_to_broadcast_is_fully_shuffled_only_once(
    tight, market_dir, tmp_path
):
    session = session_with(
        tight,
        {BROADCAST_LIMIT_KEY: "100000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    export_df = read_customers(session, market_dir)
    table = RawCustomerTable(session, str(tmp_path))
    timestamps_df = read_updates(session, market_dir).select(
        "changed_at", "received_at"
    )
    timestamp_columns = {
        name: lit("2014-10-01").cast(data_type)
        for name, data_type in timestamps_df.dtypes
    }
    batch_df = export_df.filter("id % 2 = 0").withColumns(
        {"update_id": col("id"), **timestamp_columns}
    )
    table.start(export_df)
    _, shuffle_bytes = measure_shuffle_bytes(session, lambda: table.apply(batch_df))
    expected_df = export_df.withColumn("update_id", when(col("id") % 2 == 0, col("id")))
    assert (
        table.read().select(*expected_df.columns).sort("id").collect()
        == expected_df.sort("id").collect()
    )
    assert shuffle_bytes < 2 * measure_single_shuffle_bytes(batch_df)
