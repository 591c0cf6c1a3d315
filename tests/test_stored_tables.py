"""Check that stored table writes are atomic, idempotent per label and lossless."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StringType
from clientela.schema import nullable
from clientela.sinks.formats import CSV, JSON_LINES
from clientela.sinks.latest_table import MergeOnReadTable
from clientela.sinks.outputs import Locations
from clientela.sinks.published import PublishedDataset
from clientela.sinks.stored_table import StoredTable, obsolete_folders
from tests.awkward_data import TEXTS
from tests.builders import make_df
from tests.comparison import assert_same_rows, column_values


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), nullable(("id", LongType())))


def ids(table: StoredTable) -> list[int]:
    return sorted(column_values(table.read(), "id"))


def test_read_returns_latest_snapshot_and_subsequent_appends(spark, table):
    assert ids(table) == []
    table.append(spark.range(1))
    table.replace(spark.range(1, 3))
    snapshot_df = table.read()
    for _ in range(2):
        table.append(spark.range(3, 4), "once")
    assert ids(table) == [1, 2, 3]
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_unchanged_and_is_obsolete_after_next_replace(
    spark, table, tmp_path
):
    (tmp_path / "notes").mkdir()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            spark.range(100).select(
                expr("if(id < 99, id, raise_error('half-way')) AS id")
            )
        )
    assert ids(table) == [0, 1] and obsolete_folders(spark, table.location) == []

    table.replace(spark.range(5, 6))
    obsolete_dirs = {
        Path(path).name for path in obsolete_folders(spark, table.location)
    }
    assert ids(table) == [5]
    assert {path.name for path in tmp_path.iterdir()} - obsolete_dirs == {
        "notes",
        Path(*table.parts()).name,
    }


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    texts = [
        *TEXTS,
        None,
        "\r",
        "a\rb",
        "\n",
        '""',
        '\\"',
        "\t",
        "\ufeffmark",
        "text",
        "\x00",
        "a\x00 ",
    ]
    df = make_df(
        spark,
        "id bigint, text string, last string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    table = StoredTable(spark, str(tmp_path), df.schema, file_format)
    table.replace(df)
    assert_same_rows(table.read().collect(), df.collect())


def test_failed_computation_leaves_published_dataset_unchanged(spark, tmp_path):
    dataset = PublishedDataset(spark, str(tmp_path), nullable(("id", LongType())))
    dataset.replace(spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        dataset.replace(
            spark.range(100).select(
                expr("if(id < 99, id, raise_error('half-way')) AS id")
            )
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        PublishedDataset(spark, str(tmp_path), nullable(("id", LongType()))).replace(
            spark.range(2)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_cleanup_deletes_only_parts_written_by_current_run(spark, tmp_path):
    location = tmp_path / "a[b]{c}"
    spark.range(1).write.parquet(str(location / "000001_full__0123abcd"))
    table = StoredTable(spark, str(location), nullable(("id", LongType())))
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert ids(table) == [0, 1, 2, 3, 4]
    assert sorted(path.name[:6] for path in location.iterdir()) == [
        "000001",
        "000004",
        "000005",
    ]


def test_compaction_preserves_latest_row_per_key(spark, tmp_path):
    schema = nullable(("id", LongType()), ("time", LongType()), ("value", StringType()))
    table = MergeOnReadTable(
        StoredTable(spark, str(tmp_path), schema), "id", ["time"], max_parts=2
    )
    for batch in (
        [(1, 5, "new"), (2, 1, "old")],
        [(1, 2, "late")],
        [(2, 3, None)],
        [(1, 4, "late"), (3, 1, "only")],
    ):
        table.merge(make_df(spark, schema.toDDL(), batch))
        assert len(table.table.parts()) <= 2
    assert_same_rows(
        table.read().collect(), [(1, 5, "new"), (2, 3, None), (3, 1, "only")]
    )


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_rejects_duplicate_output_locations():
    with pytest.raises(ValueError, match="of its own"):
        Locations("rejected", "headers", "documents", "csv", "documents/")
