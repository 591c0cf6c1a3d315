"""Tests for the validated export, collection sync, master records and contact list, including their output files."""

import csv
import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from clientela import schema
from clientela.plans.identity.master_records import build_customer_master
from clientela.plans.loading.checked_export import publish_checked_export
from clientela.plans.loading.collection_sync import sync_raw_collection
from clientela.plans.models import audience, predictions
from clientela.sources.tables import read_customers, read_updates
from tests.builders import (
    HEADER,
    csv_line,
    customer,
    file_lines,
    make_random_customers,
    update,
    write_tables,
)
from tests.comparison import assert_same_rows, column_values
from tests.interruptions import stopped_while_writing


def test_only_valid_files_are_published_and_previous_output_is_replaced(
    spark, tmp_path
):
    def make_lines_with_one_missing_income(n_rows: int) -> list[str]:
        return [HEADER, csv_line(0, income="NA"), *map(csv_line, range(1, n_rows))]

    files = {
        "sound": ["\ufeff" + HEADER, csv_line(1), "broken"],
        "renamed": [HEADER.lower(), csv_line(1)],
        "nobody": [HEADER],
        "two percent": make_lines_with_one_missing_income(50),
        "just under": make_lines_with_one_missing_income(51),
    }
    lines = [line for name, texts in files.items() for line in file_lines(name, texts)]
    output_dir = tmp_path / "export"
    data_dir = write_tables(tmp_path / "now", campaign_file_lines=lines)
    previous_dir = write_tables(
        tmp_path / "earlier",
        campaign_file_lines=file_lines("old", [HEADER, csv_line(9)]),
    )
    publish_checked_export(spark, previous_dir, str(output_dir))
    with stopped_while_writing("export"):
        publish_checked_export(spark, data_dir, str(output_dir))

    assert_same_rows(
        publish_checked_export(spark, data_dir, str(output_dir)).collect(),
        [
            ("sound", "passed", 1, 0, 1),
            ("renamed", "header", 1, 0, 0),
            ("nobody", "empty", 0, 0, 0),
            ("two percent", "missing_income", 50, 1, 0),
            ("just under", "passed", 51, 1, 50),
        ],
    )
    rows = [
        row
        for file in output_dir.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(rows) == 51 and not any(path.is_dir() for path in output_dir.iterdir())
    reason_counts_df = (
        spark.read.parquet(f"{output_dir}_quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "shape": 1,
        "header": 2,
        "empty": 1,
        "missing_income": 51,
    }


def test_sync_keeps_lowest_keys_and_is_idempotent_after_interruption(spark, tmp_path):
    def run_sync(run_name: str, ids: list[int]) -> list:
        lines = file_lines(
            "a.csv",
            [HEADER, *(csv_line(customer_id, income="NA") for customer_id in ids)],
        )
        dump = [{"doc_key": "0" * 24, "doc_json": '{"ID": 1, "cut off'}]
        data_dir = write_tables(
            tmp_path / run_name, campaign_file_lines=lines, raw_collection=dump
        )
        return sync_raw_collection(spark, data_dir, str(tmp_path / "output")).collect()

    assert Counter(row.action for row in run_sync("first", [1, 1, 1, 2])) == {
        "inserted": 4,
        "deleted": 1,
    }
    before = sorted(
        spark.read.json(str(tmp_path / "output" / "raw_collection")).collect()
    )
    with stopped_while_writing("raw_collection"):
        run_sync("stopped", [1, 1, 3])
    assert sorted((row.action, row.ID) for row in run_sync("again", [1, 1, 3])) == [
        ("kept", 1),
        ("kept", 1),
        ("kept", 3),
    ]
    after = sorted(
        spark.read.json(str(tmp_path / "output" / "raw_collection")).collect()
    )
    assert len(after) == 3 and after[:2] == before[:2]
    assert (
        spark.read.parquet(str(tmp_path / "output" / "rejected_documents")).count() == 1
    )


def test_master_record_uses_latest_value_and_falls_back_to_most_frequent(
    spark, tmp_path
):
    customers = [
        customer(1, response=1),
        customer(1, response=1),
        customer(2),
        customer(3, recency=5),
    ]
    updates = [
        update(1, 4, recency=6, response=0),
        update(2, 3, day=1, income=math.nan, mntwines=77, response=None),
    ]
    customers += [customer(9, income=None)]
    customers += [
        customer(7, year_birth=1950, kidhome=None, education=level)
        for level in ("PhD", "Basic", "Basic")
    ]
    data_dir = write_tables(
        tmp_path, campaign_customers=customers, customer_updates=updates
    )
    master_df = build_customer_master(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(
        master_df.select(
            "person_id",
            "n_ids",
            "last_changed_at",
            "education",
            "income",
            "mntwines",
            "response",
        ).collect(),
        [
            (1, 4, datetime(2014, 10, 2), "Graduation", 50000.0, 77, 0),
            (7, 1, None, "PhD", 50000.0, 10, 0),
            (9, 1, None, "Graduation", None, 10, 0),
        ],
    )
    person_ids_df = spark.read.parquet(str(tmp_path / "output" / "person_ids"))
    assert_same_rows(
        person_ids_df.collect(), [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (9, 9)]
    )


def test_master_records_match_reference_implementation_on_edge_cases(
    as_if_large, awkward_dir, tmp_path
):
    master_rows = build_customer_master(
        as_if_large, awkward_dir, str(tmp_path)
    ).collect()
    person_id_map = dict(
        as_if_large.read.parquet(str(tmp_path / "person_ids")).collect()
    )

    def collect_populated_cells(df) -> list[tuple]:
        rows = [row for row in df.collect() if row.id is not None]
        cells = [
            ((person_id_map[row.id], name), row[name], row.id)
            for row in rows
            for name in schema.ANALYSED_COLUMNS[1:]
        ]
        return [cell for cell in cells if cell[1] is not None and cell[1] == cell[1]]

    votes_by_key = defaultdict(lambda: defaultdict(set))
    for key, value, customer_id in collect_populated_cells(
        read_customers(as_if_large, awkward_dir)
    ):
        votes_by_key[key][value].add(customer_id)
    expected = {
        key: max((len(ids), value) for value, ids in votes.items())[1]
        for key, votes in votes_by_key.items()
    }
    expected |= {
        cell[0]: cell[1]
        for cell in collect_populated_cells(
            read_updates(as_if_large, awkward_dir).sort(*schema.UPDATE_ORDER)
        )
    }
    actual = {
        (row.person_id, name): row[name]
        for row in master_rows
        for name in schema.ANALYSED_COLUMNS[1:]
    }
    assert {
        key: value for key, value in actual.items() if value is not None
    } == expected
    assert sum(row.n_ids for row in master_rows) == len(person_id_map)


def test_audience_is_scored_by_stored_model_and_deduplicated(spark, tmp_path):
    customers = [
        row | {"z_costcontact": 3, "z_revenue": 11}
        for row in make_random_customers(1500)
    ]
    profiles = [
        {name: value for name, value in row.items() if name != "id"}
        for row in customers
    ]
    updates = [
        update(1, 5, **profiles[0] | {"response": 1}),
        update(2, customers[1]["id"], **profiles[1] | {"income": None}),
    ]
    data_dir = write_tables(
        tmp_path, campaign_customers=customers, customer_updates=updates
    )
    with stopped_while_writing("contact_list"):
        audience.build_campaign_audience(spark, data_dir, str(tmp_path / "output"))
    audience_rows = audience.build_campaign_audience(
        spark, data_dir, str(tmp_path / "output")
    ).collect()

    scores = dict(
        predictions.response_propensity(spark, data_dir).select("id", "score").collect()
    )
    scores[5], _ = scores.pop(customers[0]["id"]), scores.pop(customers[1]["id"])
    assert_same_rows(
        audience_rows,
        [(key, score, 11 * score - 3, 11 * score > 3) for key, score in scores.items()],
    )
    contact_ids = column_values(
        spark.read.parquet(str(tmp_path / "output" / "contact_list")), "id"
    )
    assert contact_ids and sorted(contact_ids) == sorted(
        row.id for row in audience_rows if row.contact
    )


def test_audience_scores_are_calibrated_on_generated_customers(spark, sample_dir):
    recent_customers_df = read_customers(spark, sample_dir).filter(
        "dt_customer >= '2014-01-01'"
    )
    scored_df = audience.build_campaign_audience(spark, sample_dir).join(
        recent_customers_df, "id"
    )
    mean_score, response_rate = scored_df.selectExpr(
        "avg(score)", "avg(int(response = 1))"
    ).first()
    assert mean_score == pytest.approx(response_rate, abs=0.03)
