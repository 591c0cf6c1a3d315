"""Validate export files and publish only those that pass, so one bad file cannot corrupt the curated table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from clientela.operators.joins import Lookup
from clientela.plans.curation.customers import curate
from clientela.schema import CURATED_SCHEMA, LINES_SCHEMA, RAW_SCHEMA
from clientela.sinks.formats import CSV
from clientela.sinks.published import PublishedDataset
from clientela.sources.csv_files import find_malformed_lines, parse_lines
from clientela.sources.tables import read_file_lines
from clientela.vocabulary import MAX_MISSING_PCT
from clientela.workspace import (
    checkpoint,
    new_folder_path,
    run_concurrently,
    ensure_min_partitions,
    staged,
)


def validate_files(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each file's ``verdict``, accepted row count (``n_rows``) and null income count (``n_missing``).

    The verdict is the first failed check ('header', 'empty', then 'missing_income'), or 'passed' if none fails.
    """
    header = ",".join(RAW_SCHEMA.names)
    n_rows = col("n_rows")
    n_missing = col("n_missing")
    is_header = (col("line_no") == 1) & col("line_text").isin(header, "\ufeff" + header)
    line_flags = lines.select("file_name", is_header.alias("is_header")).unionByName(
        accepted.select("file_name", isnull("Income").alias("is_missing")),
        allowMissingColumns=True,
    )
    file_stats = line_flags.groupBy("file_name").agg(
        bool_or("is_header").alias("has_header"),
        count("is_missing").alias("n_rows"),
        count_if("is_missing").alias("n_missing"),
    )
    verdict = (
        when(~col("has_header"), "header")
        .when(n_rows == 0, "empty")
        .when(n_missing * 100 >= n_rows * MAX_MISSING_PCT, "missing_income")
        .otherwise("passed")
    )
    return file_stats.select("file_name", verdict.alias("verdict"), n_rows, n_missing)


def publish_checked_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Publish curated rows from valid export files as CSV and return a validation report for every file.

    CSV files are written directly under ``output``. All lines from failed files, plus malformed lines from valid
    files, are written with a ``reason`` to ``quarantine``, which defaults to the sibling ``<output>_quarantine``.
    """
    output = (output or new_folder_path(spark, "checked-export")).rstrip("/")
    export = PublishedDataset(
        spark, output, StructType([LINES_SCHEMA["file_name"], *CURATED_SCHEMA]), CSV
    )
    lines = read_file_lines(spark, data_dir).select(*LINES_SCHEMA.names)
    with staged(parse_lines(ensure_min_partitions(lines), RAW_SCHEMA)) as accepted:
        report = checkpoint(validate_files(lines, accepted))
        failed_files = Lookup.of(
            report.filter("verdict != 'passed'").select(
                "file_name", col("verdict").alias("reason")
            )
        )
        malformed = find_malformed_lines(
            failed_files.join(ensure_min_partitions(lines), ["file_name"], "left_anti"),
            RAW_SCHEMA,
        ).filter("reason = 'shape'")
        rejected = failed_files.join(lines, ["file_name"]).unionByName(
            malformed.drop("bad_fields")
        )
        writes = [
            partial(
                PublishedDataset(
                    spark, quarantine or f"{output}_quarantine", rejected.schema
                ).replace,
                rejected,
            ),
            partial(
                export.copy_from,
                curate(
                    failed_files.join(accepted, ["file_name"], "left_anti"),
                    ["file_name"],
                ),
            ),
        ]
        run_concurrently(spark, writes)
    published_counts = (
        export.read().groupBy("file_name").agg(count("*").alias("n_published"))
    )
    return report.join(published_counts, "file_name", "left").fillna(0, "n_published")
