"""Ingest the customer CSV exports and report data quality issues for the upstream provider."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clientela.operators.columns import conform_to_schema
from clientela.schema import CUSTOMERS_SCHEMA, RAW_SCHEMA
from clientela.sinks.outputs import Locations, line_report
from clientela.sources.archive import restore_archive
from clientela.sources.csv_files import (
    CsvLoadResult,
    find_malformed_lines,
    infer_field_types,
    load_files,
)
from clientela.sources.tables import CUSTOMERS_TABLE, read_file_lines, table_path
from clientela.workspace import (
    new_folder_path,
    path_exists,
    run_concurrently,
    ensure_min_partitions,
)


def build_quarantine_writes(
    spark: SparkSession, load_result: CsvLoadResult, locations: Locations
) -> list[Callable[[], None]]:
    """Return callables that overwrite the rejected-line quarantine and the invalid-header report."""
    return [
        partial(
            line_report(spark, locations.rejected_lines).copy_from, load_result.rejected
        ),
        partial(
            line_report(spark, locations.wrong_headers).copy_from,
            load_result.wrong_headers,
        ),
    ]


def ingest_files(
    spark: SparkSession, input_dir: str, locations: Locations
) -> DataFrame:
    """Load a directory of exports as typed rows, quarantining malformed lines and reporting invalid headers."""
    load_result = load_files(spark, input_dir, RAW_SCHEMA)
    run_concurrently(spark, build_quarantine_writes(spark, load_result, locations))
    return load_result.accepted


def import_exports(spark: SparkSession, input_dir: str, data_dir: str) -> None:
    """Import exports as the customer table of a new data directory, for use by the audits and reports."""
    customers_path = table_path(data_dir, CUSTOMERS_TABLE)
    if path_exists(spark, customers_path):
        raise FileExistsError(f"{data_dir} has a table {CUSTOMERS_TABLE} already")
    conform_to_schema(
        ingest_files(spark, input_dir, Locations.below(data_dir)), CUSTOMERS_SCHEMA
    ).write.parquet(customers_path)


def ingest_campaign_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived exports to files and ingest them, returning one typed row per well-formed line."""
    locations = Locations.below(output or new_folder_path(spark, "ingest"))
    return ingest_files(spark, restore_archive(spark, data_dir), locations)


def csv_faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived lines that are malformed or have unparseable values, with their location and invalid fields."""
    return find_malformed_lines(
        ensure_min_partitions(read_file_lines(spark, data_dir)), RAW_SCHEMA
    )


def csv_field_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types in the exports, for comparison with the declared schema before loading."""
    return infer_field_types(
        ensure_min_partitions(read_file_lines(spark, data_dir)), RAW_SCHEMA.names
    )
