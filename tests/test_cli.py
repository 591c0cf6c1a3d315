"""Tests for the command-line interface."""

import json
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from clientela.catalog import JOBS
from clientela.cli import main
from clientela.sinks.document_store import DocumentStore
from clientela.streaming.current_records import current_customers
from tests.builders import HEADER, csv_line, write_export
from tests.comparison import assert_matches_sql


def folder_connector() -> type[DataSource]:
    """Return a fake database connector that writes each document to a file prefixed with its collection name."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.folder = options["database"]
            self.collection = options["collection"]

        def write(self, rows):
            for row in rows:
                Path(self.folder, f"{self.collection}-{uuid.uuid4()}").write_text(
                    json.dumps(row.asDict(), default=str)
                )
            return WriterCommitMessage()

    class FolderStore(DataSource):
        def writer(self, schema, overwrite):
            if not overwrite:
                raise ValueError("a collection must be replaced")
            return Writer(self.options)

    return FolderStore


def test_list_prints_description_of_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.strip().split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert list(descriptions) == list(JOBS) and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_run_rejects_output_option_for_job_without_outputs():
    with pytest.raises(SystemExit, match="takes no --output"):
        main(["run", "count_by_education", "tables", "--output", "outputs"])


def test_load_creates_queryable_tables_and_refuses_to_overwrite(spark, tmp_path):
    write_export(
        tmp_path / "exports" / "a.csv", [HEADER, csv_line(1), csv_line(2), "broken"]
    )
    command = ["load", str(tmp_path / "exports"), str(tmp_path / "tables")]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)
    assert JOBS["count_by_education"](spark, str(tmp_path / "tables")).collect() == [
        ("Graduacao", 2)
    ]


def test_sql_queries_marketing_view(spark, awkward_dir, capsys):
    main(["sql", awkward_dir, "select max(ComprasEmLoja) from marketing"])
    assert "32767" in capsys.readouterr().out


def test_deliver_writes_outputs_and_both_database_collections(spark, tmp_path, capsys):
    # Connectors are looked up in the active session, which is the last one to have created a DataFrame.
    spark.createDataFrame([], "id int")
    spark.dataSource.register(folder_connector())
    write_export(
        tmp_path / "exports" / "a.csv", [HEADER, csv_line(1), csv_line(2, income="")]
    )
    store_args = ["--store", "FolderStore", "--store-option", "database", str(tmp_path)]
    main(["deliver", str(tmp_path / "exports"), str(tmp_path / "outputs"), *store_args])
    assert "marketing_view" in capsys.readouterr().out
    for collection, ids in {
        "raw_collection": [1, 2],
        "curated_collection": [1],
    }.items():
        assert (
            sorted(
                json.loads(file.read_text())["ID"]
                for file in tmp_path.glob(f"{collection}-*")
            )
            == ids
        )


@pytest.mark.parametrize(
    ("job", "collection"),
    [
        ("land_raw_collection", "raw_collection"),
        ("export_curated_collection", "curated_collection"),
    ],
)
def test_collection_job_writes_to_document_store(
    spark, awkward_dir, tmp_path, job, collection
):
    spark.createDataFrame([], "id int")
    spark.dataSource.register(folder_connector())
    written_df = JOBS[job](
        spark,
        awkward_dir,
        store=DocumentStore("FolderStore", {"database": str(tmp_path)}),
    )
    stored_id_counts = Counter(
        json.loads(file.read_text())["ID"] for file in tmp_path.glob(f"{collection}-*")
    )
    assert stored_id_counts and stored_id_counts == Counter(
        row.ID for row in written_df.collect()
    )


def test_watch_processes_pending_input_files(spark, awkward_dir, tmp_path, capsys):
    main(
        ["watch", "customers", f"{awkward_dir}/customer_updates.parquet", str(tmp_path)]
    )
    assert_matches_sql(
        current_customers(spark, str(tmp_path)).read(),
        awkward_dir,
        "stream_latest_customers",
    )

    main(["folders", str(tmp_path / "customers")])
    assert Path(
        capsys.readouterr().out.strip().removeprefix("file:"), "_SUCCESS"
    ).exists()
