"""End-to-end tests from CSV files to published outputs, using synthetic exports with deliberately malformed lines."""

import csv
import gzip
import json
from pathlib import Path

import pytest

from clientela import schema
from clientela.plans.loading.campaign_job import (
    compute_control_totals,
    deliver_campaign,
)
from clientela.plans.loading.csv_exports import ingest_campaign_csv
from clientela.plans.loading.raw_collection import land_raw_collection
from clientela.sinks.outputs import Locations, line_report
from clientela.sources.archive import restore_files
from clientela.sources.csv_files import load_files
from tests.builders import (
    HEADER,
    csv_line,
    file_lines,
    make_table_df,
    write_export,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import stopped_while_writing
from tests.sessions import session_with

EXPECTED_TOTALS = [
    ("rejected_lines", 2, None, None),
    ("raw_collection", 5, 4, 300),
    ("curated_csv", 4, 3, 240),
    ("curated_collection", 4, 3, 240),
    ("marketing_view", 4, 3, 240),
]


def read_output_files(location: str) -> list[str]:
    """Recursively read all part files, as a consumer that knows only the output path would."""
    return [file.read_text() for file in Path(location).rglob("part-*")]


def read_gzipped_output_files(location: str) -> list[str]:
    """Recursively read and decompress all part files. Every file must be gzipped."""
    return [
        gzip.decompress(file.read_bytes()).decode()
        for file in Path(location).rglob("part-*")
    ]


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    write_export(
        export_dir / "a.csv",
        ["\ufeff" + HEADER, csv_line(1), "", "too,few", csv_line(2, income="NA")],
        "\r\n",
    )
    edge_case_line = csv_line(3, year_birth=85, education='" a,""b"""')
    write_export(
        export_dir / "late" / "b c+.csv",
        [HEADER.replace("Income", "Salary"), edge_case_line, '"open'],
    )
    (export_dir / "c.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, csv_line(1), csv_line(4)]).encode())
    )
    return str(export_dir)


@pytest.fixture(scope="module")
def delivered(spark, exports, tmp_path_factory) -> Locations:
    """Interrupt the job mid-write, rerun it to completion and return the output locations."""
    locations = Locations.below(str(tmp_path_factory.mktemp("outputs")))
    with stopped_while_writing("curated_csv"):
        deliver_campaign(spark, exports, locations)
    assert_same_rows(
        deliver_campaign(spark, exports, locations).collect(), EXPECTED_TOTALS
    )
    return locations


def test_read_failure_on_rerun_leaves_outputs_intact(spark, delivered, tmp_path):
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(HEADER.encode())[:40])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliver_campaign(spark, str(tmp_path), delivered)
    assert_same_rows(
        compute_control_totals(spark, delivered).collect(), EXPECTED_TOTALS
    )


def test_partial_output_is_never_read_and_restart_is_idempotent(
    spark, exports, delivered
):
    with stopped_while_writing("raw_collection"):
        deliver_campaign(spark, exports, delivered)
    with pytest.raises(FileNotFoundError, match="raw_collection"):
        compute_control_totals(spark, delivered)
    assert_same_rows(
        deliver_campaign(spark, exports, delivered).collect(), EXPECTED_TOTALS
    )
    assert "".join(read_output_files(delivered.raw_collection)).count("\n") == 5
    assert (
        "".join(read_gzipped_output_files(delivered.curated_collection)).count("\n")
        == 4
    )
    assert spark.read.csv(delivered.curated_csv, header=True).count() == 4


def test_malformed_lines_and_invalid_headers_are_reported_with_file_and_line_number(
    spark, delivered
):
    rejected = line_report(spark, delivered.rejected_lines).read().collect()
    assert_same_rows(rejected, [("a.csv", 4, "too,few"), ("b c+.csv", 3, '"open')])
    headers = line_report(spark, delivered.wrong_headers).read().collect()
    assert_same_rows(headers, [("b c+.csv", 1, HEADER.replace("Income", "Salary"))])


def test_csv_export_is_standard_csv_with_header_in_every_file(spark, delivered):
    readers = [
        csv.DictReader(text.splitlines())
        for text in read_output_files(delivered.curated_csv)
    ]
    assert all(reader.fieldnames == schema.CURATED_SCHEMA.names for reader in readers)
    (row,) = (row for reader in readers for row in reader if row["ID"] == "3")
    assert (row["Educacao"], row["Data_cadastro"], row["FaixadeIdade"]) == (
        ' a,"b"',
        "2013-04-25",
        "",
    )


def test_documents_have_every_field_and_explicit_nulls(spark, delivered):
    def parse_by_id(file_contents: list[str]) -> dict[int, dict]:
        return {
            row["ID"]: row
            for row in map(json.loads, "".join(file_contents).splitlines())
        }

    raw = parse_by_id(read_output_files(delivered.raw_collection))[2]
    curated = parse_by_id(read_gzipped_output_files(delivered.curated_collection))[3]
    assert list(raw) == schema.RAW_SCHEMA.names and (
        raw["Income"],
        raw["Education"],
    ) == (None, "Graduation")
    assert list(curated) == schema.CURATED_SCHEMA.names
    assert (
        curated["AnoNascimento"],
        curated["Data_cadastro"],
        curated["FaixadeIdade"],
    ) == ("85", "2013-04-25", None)


def test_landing_twice_overwrites_previous_documents(spark, awkward_dir, tmp_path):
    land_raw_collection(spark, awkward_dir, str(tmp_path))
    landed_df = land_raw_collection(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(landed_df, awkward_dir, "land_raw_collection")
    assert (
        "".join(read_output_files(tmp_path / "raw_collection")).count("\n")
        == landed_df.count()
    )


def test_ingestion_supports_long_file_names(spark, tmp_path):
    names = ["é" * 125, "a/../b" * 900]
    lines = [line for name in names for line in file_lines(name, [HEADER, csv_line(1)])]
    ingested_df = ingest_campaign_csv(
        spark, write_tables(tmp_path, campaign_file_lines=lines)
    )
    assert sorted(row.file_name for row in ingested_df.collect()) == sorted(names)


def test_line_numbers_are_preserved_when_file_is_split_or_restored_in_chunks(
    spark, tmp_path
):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    malformed_line = "\ufeffbroken"
    lines = [
        HEADER,
        *(
            csv_line(line_number) if line_number % 3 else malformed_line
            for line_number in range(2, 150)
        ),
    ]
    write_export(tmp_path / "split.csv", lines)
    archive_df = make_table_df(
        session, "campaign_file_lines", file_lines("restored.csv", lines)
    )
    restore_files(archive_df, str(tmp_path / "archive"), lines_per_piece=40)

    result = load_files(session, str(tmp_path), schema.RAW_SCHEMA)
    positions = [
        (name, line_number)
        for name in ("split.csv", "restored.csv")
        for line_number in range(2, 150)
    ]
    assert_same_rows(
        result.accepted.select("file_name", "ID").collect(),
        [pos for pos in positions if pos[1] % 3],
    )
    assert_same_rows(
        result.rejected.collect(),
        [(*pos, malformed_line) for pos in positions if not pos[1] % 3],
    )
    assert result.wrong_headers.isEmpty()
