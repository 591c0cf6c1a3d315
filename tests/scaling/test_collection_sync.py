"""Tests that collection sync detects every difference with few rescans of intermediate results."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from clientela.plans.loading.collection_sync import synchronise
from clientela.schema import DUMP_SCHEMA, RAW_SCHEMA
from clientela.sinks.collection import FolderCollection
from clientela.sinks.published import PublishedDataset
from clientela.workspace import stage
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_executed_plan
from tests.costs import measure_rows_read


def synchronised(
    spark: SparkSession, folder: Path, wanted: list[dict], held: dict[str, str]
) -> DataFrame:
    """Sync a collection to the ``wanted`` source rows and return the resulting actions.

    ``held`` maps each existing document's key to its JSON text. Missing fields are treated as null.
    """
    json_df = make_df(spark, "text string", [(json.dumps(row),) for row in wanted])
    source_df = stage(
        json_df.select(from_json("text", RAW_SCHEMA).alias("row")).select("row.*")
    )
    collection = FolderCollection(
        spark,
        str(folder / "collection"),
        make_df(spark, DUMP_SCHEMA.toDDL(), held.items()),
    )
    return synchronise(
        source_df,
        collection,
        PublishedDataset(spark, str(folder / "rejected"), DUMP_SCHEMA),
    )


def test_sync_steps_read_only_relevant_rows(spark, tmp_path):
    n_rows = 2000
    source_rows = [{"ID": i} for i in range(n_rows // 2, n_rows // 2 + n_rows)]
    existing_docs = {f"{i:04d}": json.dumps({"ID": i}) for i in range(n_rows)}
    actions_df, n_read = measure_rows_read(
        spark, partial(synchronised, spark, tmp_path, source_rows, existing_docs)
    )
    assert dict(actions_df.groupBy("action").count().collect()) == {
        "kept": 1000,
        "deleted": 1000,
        "inserted": 1000,
    }
    assert n_read < 12 * n_rows


def test_sync_handles_null_ids_duplicates_signed_zeros_and_malformed_documents(
    any_size, tmp_path
):
    source_rows = [
        {},
        {},
        {"ID": 1},
        {"ID": 2},
        {"ID": 2},
        {"ID": 2},
        {"ID": 3, "Income": -0.0},
        {"Education": ""},
    ]
    existing_docs = {
        "c": "{}",
        "b": '{"ID": null}',
        "a": "{}",
        "e": '{"ID": 1}',
        "d": '{"ID": 1}',
        "f": '{"ID": 2}',
    }
    # The truncated document is synthetic test data.
    existing_docs |= {
        "g": '{"ID": 3, "Income": 0.0}',
        "h": '{"ID": 4}',
        "i": '{"ID": 4}',
        "j": '{"ID": 1, "cut',
        "k": "",
    }
    kept = [("kept", *document) for document in zip("abdfg", [None, None, 1, 2, 3])]
    deleted = [
        ("deleted", *document)
        for document in zip("cehijk", [None, 1, 4, 4, None, None])
    ]
    inserted = [("inserted", None, customer_id) for customer_id in (2, 2, None)]
    assert_same_rows(
        synchronised(any_size, tmp_path, source_rows, existing_docs).collect(),
        kept + deleted + inserted,
    )


@pytest.mark.parametrize("n_copies", [3, 10])
def test_inserts_are_shuffled_only_when_copies_exceed_per_task_limit(
    spark, tmp_path, monkeypatch, n_copies
):
    monkeypatch.setattr("clientela.plans.loading.collection_sync.COPIES_PER_TASK", 3)
    actions_df = synchronised(spark, tmp_path, [{"ID": 1}] * n_copies, {})
    assert ("Exchange" in get_executed_plan(actions_df)) == (n_copies > 3)
    assert_same_rows(actions_df.collect(), [("inserted", None, 1)] * n_copies)
    assert (
        spark.read.json(str(tmp_path / "collection"))
        .select("doc_key")
        .distinct()
        .count()
        == n_copies
    )


@pytest.mark.parametrize(("n_deleted", "n_inserted"), [(0, 2), (1, 1)])
def test_sync_raises_when_changes_are_partially_applied(
    spark, tmp_path, monkeypatch, n_deleted, n_inserted
):
    original_change = FolderCollection.change

    def apply_partial_change(
        collection: FolderCollection, deleted_keys: DataFrame, inserted: DataFrame
    ) -> None:
        original_change(
            collection, deleted_keys.limit(n_deleted), inserted.limit(n_inserted)
        )

    monkeypatch.setattr(FolderCollection, "change", apply_partial_change)
    with pytest.raises(RuntimeError, match="still differs"):
        synchronised(spark, tmp_path, [{"ID": 1}, {"ID": 1}], {"a": '{"ID": 2}'})
