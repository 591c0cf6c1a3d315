"""Stored tables and streams reach the same result however the updates arrive and wherever a run stops."""

import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import month

from clientela.plans.updates.stored_customers import (
    RawCustomerTable,
    refresh_curated_customers,
    upsert_customer_updates,
)
from clientela.sources.tables import read_customers, read_updates
from clientela.streaming import alerts, arriving_files, current_records
from clientela.streaming.runner import read_update_stream
from tests.builders import (
    HEADER,
    csv_line,
    customer,
    file_lines,
    make_table_df,
    update,
    write_export,
    write_rows,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    column_values,
    get_executed_plan,
)
from tests.interruptions import stopped_at


def test_deliveries_may_come_twice_and_in_any_order(spark, awkward_dir, tmp_path):
    updates = read_updates(spark, awkward_dir)
    is_old = month("changed_at") == 10
    table = RawCustomerTable(spark, str(tmp_path))
    table.start(read_customers(spark, awkward_dir))
    for delivery in (~is_old, is_old, is_old):
        table.apply(updates.filter(delivery))
    assert_matches_sql(table.read(), awkward_dir, "upsert_customer_updates")
    without_id = set(column_values(updates.filter("id IS NULL"), "update_id"))
    assert without_id and sorted(
        column_values(table.quarantine.read(), "update_id")
    ) == sorted(without_id)


def test_merges_settle_null_ids_repeats_ties_and_undated_updates(any_size, tmp_path):
    undated = {"changed_at": None}
    deliveries = [
        [
            update(1, 1, day=5),
            update(2, 3, day=5),
            update(3, 4, day=5),
            update(9, 5) | undated,
            update(4, None),
        ],
        [],
        [
            update(5, 1, day=4),
            update(2, 3, day=5, recency=1),
            update(6, 4) | undated,
            update(7, 5) | undated,
        ],
    ]
    table = RawCustomerTable(any_size, str(tmp_path))
    table.start(
        make_table_df(
            any_size,
            "campaign_customers",
            map(customer, [None, None, 0, 1, 1, 2, 2, 3, 4]),
        )
    )
    for delivery in deliveries:
        table.apply(make_table_df(any_size, "customer_updates", delivery * 2))
    left_alone = [(key, None, 30) for key in (None, None, 0, 2, 2)]
    updated = [(1, 1, 30), (3, 2, 1), (4, 3, 30), (5, 7, 30)]
    assert_same_rows(
        table.read().select("id", "update_id", "recency").collect(),
        left_alone + updated,
    )


def test_a_stopped_refresh_resumes_with_the_unfinished_delivery(
    spark, awkward_dir, tmp_path
):
    with stopped_at("customers", "201412"):
        refresh_curated_customers(spark, awkward_dir, str(tmp_path))
    refreshed = refresh_curated_customers(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(refreshed, awkward_dir, "refresh_curated_customers")
    assert (
        len(list(tmp_path.glob("customers/*_export-*")))
        == len(list(tmp_path.glob("customers/*_201411-*")))
        == 1
    )


def test_a_merge_rewrites_only_its_buckets_and_reading_is_a_plain_scan(
    as_if_large, tmp_path
):
    table = RawCustomerTable(as_if_large, str(tmp_path))
    table.start(
        make_table_df(as_if_large, "campaign_customers", map(customer, range(200)))
    )
    files = set(table.read().inputFiles())
    delivery = make_table_df(as_if_large, "customer_updates", [update(1, 7)])
    with stopped_at("customers"):
        table.apply(delivery)
    assert set(table.read().inputFiles()) == files

    table.apply(delivery)
    assert (
        len({Path(file).parent.name for file in files ^ set(table.read().inputFiles())})
        == 1
        < len(files)
    )
    assert "Exchange" not in get_executed_plan(table.read())
    assert dict(table.read().select("id", "update_id").collect()) == dict.fromkeys(
        range(200)
    ) | {7: 1}

    table.apply(delivery)
    assert (
        len(list(tmp_path.glob("customers/*/bucket=*")))
        == len({Path(file).parent for file in files}) + 1
    )


def test_another_export_or_a_corrected_month_in_the_same_folder_is_noticed(
    spark, tmp_path
):
    def run(job, name: str, customers: list[dict], updates: list[dict]) -> None:
        data_dir = write_tables(
            tmp_path / name, campaign_customers=customers, customer_updates=updates
        )
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / f"[{job.__name__}]")),
            data_dir,
            job.__name__,
        )

    run(upsert_customer_updates, "first", [customer(1), customer(2)], [update(1, 1)])
    run(upsert_customer_updates, "second", [customer(3), customer(4)], [update(2, 3)])
    run(
        refresh_curated_customers,
        "wrong",
        [customer(1), customer(2)],
        [update(1, 1, mntwines=99)],
    )
    run(
        refresh_curated_customers,
        "corrected",
        [customer(1), customer(2)],
        [update(1, 2, mntwines=99)],
    )


def test_twin_alerts_read_the_export_only_for_the_index_and_keep_few_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(alerts, "MAX_ALERT_PARTS", 1)
    export = tmp_path / "export.parquet"
    output = str(tmp_path / "output")
    write_rows(export, "campaign_customers", [customer(1), customer(2)])
    for number in range(4):
        write_rows(
            tmp_path / "inbox" / f"{number}.parquet",
            "customer_updates",
            [update(number, 10), update(0, 10)],
        )
    build = alerts.KnownCustomers.build

    def build_then_spoil_the_export(index: alerts.KnownCustomers, customers) -> None:
        build(index, customers)
        export.write_bytes(b"")

    monkeypatch.setattr(alerts.KnownCustomers, "build", build_then_spoil_the_export)
    updates = read_update_stream(spark, str(tmp_path / "inbox"), maxFilesPerTrigger="1")
    alerts.start_duplicate_alerts(
        updates, spark.read.parquet(str(export)), output
    ).awaitTermination()
    assert sorted(
        column_values(alerts.twin_alerts(spark, output).read(), "update_id")
    ) == [0, 1, 2, 3]
    assert len(list(Path(output, "alerts").iterdir())) == 2


def test_the_twin_index_copes_with_odd_rows_and_follows_its_export(spark, tmp_path):
    index = alerts.KnownCustomers(spark, str(tmp_path))
    updates = [
        update(1, 10),
        update(1, 10),
        update(2, None),
        update(3, 1),
        update(4, 11, education=None),
    ]

    def alerts_against(export: list[dict]) -> list:
        index.build(make_table_df(spark, "campaign_customers", export))
        found = index.find_twins(make_table_df(spark, "customer_updates", updates))
        return found.select("update_id", "twin_id", "n_twins").collect()

    twins = [customer(5), customer(5), customer(6, response=1)]
    incomplete = [
        customer(None),
        customer(1, education=None),
        customer(2, income=math.nan),
    ]
    assert alerts_against([]) == []
    assert alerts_against([*twins, *incomplete, customer(3, response=None)]) == [
        (1, 5, 2)
    ]
    assert alerts_against([*twins, *incomplete, customer(3)]) == [(1, 3, 3)]
    written = set(tmp_path.glob("*/*"))
    index.build(
        make_table_df(spark, "campaign_customers", [customer(3), *incomplete, *twins])
    )
    assert set(tmp_path.glob("*/*")) == written


def test_streaming_an_archive_again_adds_only_its_new_files(spark, tmp_path):
    lines = []
    for name in ("first.csv", "second.csv"):
        lines += file_lines(name, [HEADER, csv_line(1)])
        data_dir = write_tables(tmp_path / name, campaign_file_lines=lines)
        curated = arriving_files.stream_curate_files(
            spark, data_dir, str(tmp_path / "output")
        )
    assert sorted(column_values(curated, "file_name")) == ["first.csv", "second.csv"]


@pytest.mark.parametrize(
    ("name", "stopping_table", "after_write"),
    [
        ("stream_latest_customers", "customers", True),
        ("stream_spend_by_education", "histogram", True),
        ("stream_spend_by_education", "profile", False),
        ("stream_missing_income_monitor", "daily_figures", True),
        ("stream_missing_income_monitor", "daily_figures", False),
        ("stream_twin_alerts", "alerts", True),
    ],
)
def test_a_stream_of_updates_survives_a_stop(
    spark, awkward_dir, tmp_path, name, stopping_table, after_write
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    customers = read_customers(spark, awkward_dir)
    start, table = {
        "stream_latest_customers": (
            current_records.start_current_customers,
            current_records.current_customers,
        ),
        "stream_spend_by_education": (
            current_records.start_wine_profile,
            current_records.wine_profile,
        ),
        "stream_missing_income_monitor": (
            alerts.start_income_monitor,
            alerts.daily_figures,
        ),
        "stream_twin_alerts": (
            lambda rows, to: alerts.start_duplicate_alerts(rows, customers, to),
            alerts.twin_alerts,
        ),
    }[name]

    def receive(*parts: int) -> None:
        inbox.mkdir(exist_ok=True)
        for part in parts:
            shutil.copy(
                Path(awkward_dir, "customer_updates.parquet", f"part-{part}.parquet"),
                inbox,
            )
        start(
            read_update_stream(spark, str(inbox), maxFilesPerTrigger="1"), output
        ).awaitTermination()

    with stopped_at(stopping_table, "batch-1", after_write):
        receive(2, 0)
    receive(1)
    assert_matches_sql(table(spark, output).read(), awkward_dir, name)


def test_an_absent_table_is_not_taken_for_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customer_updates"):
        current_records.stream_latest_customers(spark, str(tmp_path))


def test_each_arriving_file_is_curated_once_despite_a_stop(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    lines = [HEADER, csv_line(1), csv_line(1), csv_line(2, income=""), "broken"]
    write_export(inbox / "first.csv", lines)
    with stopped_at("rejected_lines"):
        arriving_files.start_file_curation(spark, str(inbox), output).awaitTermination()
    write_export(inbox / "again.csv", lines)
    write_export(inbox / "nobody.csv", [HEADER])
    arriving_files.start_file_curation(spark, str(inbox), output).awaitTermination()

    curated = (
        arriving_files.curated_rows_table(spark, output)
        .read()
        .select("file_name", "ID")
    )
    assert_same_rows(curated.collect(), [("first.csv", 1), ("again.csv", 1)] * 2)
    rejected = arriving_files.line_report_table(spark, output, "rejected_lines").read()
    assert_same_rows(
        rejected.collect(), [("first.csv", 5, "broken"), ("again.csv", 5, "broken")]
    )
