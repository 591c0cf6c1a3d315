"""Curate CSV exports as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clientela.plans.curation.customers import curate
from clientela.schema import CURATED_SCHEMA, LINES_SCHEMA, RAW_SCHEMA
from clientela.sinks.stored_table import StoredTable
from clientela.sources.archive import restore_new_files
from clientela.sources.csv_files import parse_scanned, scan_files, split_parsed_lines
from clientela.sources.tables import read_file_lines
from clientela.streaming.runner import BATCH_LIMIT, start_stream
from clientela.workspace import (
    new_folder_path,
    run_concurrently,
    create_scratch_folder,
    staged,
)


def curated_rows_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of curated rows from all processed files, each with its source ``file_name``."""
    return StoredTable(
        spark,
        f"{output}/curated",
        StructType([LINES_SCHEMA["file_name"], *CURATED_SCHEMA]),
    )


def line_report_table(
    spark: SparkSession, output: str, report_name: str
) -> StoredTable:
    """Return the 'rejected_lines' or 'wrong_headers' table for all processed files."""
    return StoredTable(spark, f"{output}/{report_name}", LINES_SCHEMA)


def start_file_curation(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Ingest each new file in ``inbox`` exactly once into the curated, quarantine and header report tables."""

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(parse_scanned(batch, RAW_SCHEMA)) as parsed:
            result = split_parsed_lines(parsed, RAW_SCHEMA)
            writes = [
                partial(
                    curated_rows_table(spark, output).append,
                    curate(result.accepted, keep=["file_name"]),
                    label,
                ),
                partial(
                    line_report_table(spark, output, "rejected_lines").append,
                    result.rejected,
                    label,
                ),
                partial(
                    line_report_table(spark, output, "wrong_headers").append,
                    result.wrong_headers,
                    label,
                ),
            ]
            run_concurrently(spark, writes)

    lines = scan_files(spark.readStream.options(**(options or BATCH_LIMIT)), inbox)
    return start_stream(lines, output, process_batch, interval)


def stream_curate_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived exports to an inbox, stream them through curation and return the curated rows.

    If ``output`` is given, the inbox persists there so the stream can resume, and only new exports are restored.
    """
    inbox = f"{output}/inbox" if output else create_scratch_folder(spark, "exports")
    output = output or new_folder_path(spark, "arrivals")
    restore_new_files(read_file_lines(spark, data_dir), inbox)
    start_file_curation(spark, inbox, output).awaitTermination()
    return curated_rows_table(spark, output).read()
