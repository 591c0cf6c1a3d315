"""Read CSV exports into typed rows, rejected lines and a report of invalid headers.

Records never span multiple lines, so large files can be split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clientela.functions.binding import evaluate_once
from clientela.functions.csv_fields import (
    KINDS,
    infer_field_kind,
    line_shape,
    parse_record,
    split_fields,
)
from clientela.operators.columns import literal_table
from clientela.operators.joins import Lookup
from clientela.schema import LINES_SCHEMA
from clientela.sources.archive import chunk_line_offset, with_export_names
from clientela.workspace import as_pattern, ensure_min_partitions, stage

_IS_DATA_LINE = "line_no > 1 AND trim(line_text) != ''"


@dataclass(frozen=True)
class CsvLoadResult:
    """The result of loading CSV files. All three DataFrames come from a single read and parse."""

    accepted: DataFrame
    """``file_name`` and the typed fields of each well-formed line. Unparseable values are null."""

    rejected: DataFrame
    """Lines with malformed quoting or the wrong number of fields, with file name and line number."""

    wrong_headers: DataFrame
    """First lines that do not match the expected header. The text is null if the line is a valid record."""


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as a batch or a stream, with their file path and input split offset."""
    return reader.text(
        as_pattern(folder), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        rtrim("value", lit("\r")).alias("line_text"),
    )


def load_files(spark: SparkSession, folder: str, schema: StructType) -> CsvLoadResult:
    """Read a folder of UTF-8 CSV files whose fields match ``schema`` by position."""
    return split_parsed_lines(
        stage(parse_scanned(scan_files(spark.read, folder), schema)), schema
    )


def parse_scanned(scanned: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of :func:`scan_files`, or one micro-batch of it. Discard the raw text of valid records."""
    text = col("line_text")
    return (
        ensure_min_partitions(
            scanned.withColumn("position", monotonically_increasing_id())
        )
        .withColumn("record", evaluate_once(parse_record(text, schema)))
        .select(*scanned.columns, "position", "record.bad_fields", "record.values.*")
        .withColumn("line_text", when(col("bad_fields") == "", None).otherwise(text))
    )


def split_parsed_lines(lines: DataFrame, schema: StructType) -> CsvLoadResult:
    """Split the materialized output of :func:`parse_scanned` into records, rejected lines and invalid headers.

    File names and line numbers come from a lookup table with one row per input split.
    """
    splits = Lookup.of(with_export_names(_compute_split_offsets(lines)))
    lines = splits.join(lines, ["path", "split_start"], hot_keys=False)
    lines = lines.withColumn(
        "line_no", expr("first_line_no + position - first_position")
    )
    records = lines.filter("bad_fields IS NOT NULL AND line_no > 1")
    malformed = lines.filter("bad_fields IS NULL")
    headers = lines.filter("line_no = 1")
    is_expected_header = split_fields(col("line_text")).eqNullSafe(lit(schema.names))
    return CsvLoadResult(
        accepted=records.select("file_name", *schema.names),
        rejected=malformed.filter(_IS_DATA_LINE).select(*LINES_SCHEMA.names),
        wrong_headers=headers.filter(~is_expected_header).selectExpr(
            "file_name", "1L AS line_no", "line_text"
        ),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each well-formed data line in a table of numbered lines into typed fields."""
    records = _with_records(lines, schema)
    return records.filter(isnotnull("record")).select("file_name", "record.values.*")


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return data lines with an invalid structure (reason 'shape') or an unparseable field (reason 'value')."""
    bad_fields = col("record.bad_fields")
    reason = when(bad_fields.isNull(), "shape").otherwise("value")
    return (
        _with_records(lines, schema)
        .filter(~bad_fields.eqNullSafe(""))
        .select("file_name", "line_no", reason.alias("reason"), bad_fields, "line_text")
    )


def infer_field_types(lines: DataFrame, field_names: list[str]) -> DataFrame:
    """Count each field's values by kind and infer its type, ignoring repeated headers.

    Lines are pre-aggregated by shape so that each distinct shape is parsed only once.
    """
    shape_counts = (
        lines.filter(_IS_DATA_LINE)
        .groupBy(line_shape(col("line_text")).alias("shape"))
        .count()
    )
    field_kinds = (
        shape_counts.withColumn("fields", evaluate_once(split_fields(col("shape"))))
        .filter(
            (size("fields") == len(field_names))
            & ~get("fields", 0).eqNullSafe(field_names[0])
        )
        .select(posexplode("fields").alias("place", "text"), "count")
        .select(
            lit(field_names)[col("place")].alias("field_name"),
            infer_field_kind(col("text")).alias("kind"),
            "count",
        )
    )
    zero_rows = [(name, None, 0) for name in field_names]
    zero_counts = literal_table(
        lines.sparkSession, "field_name string, kind string, count bigint", zero_rows
    )
    inferred_type = (
        when(expr("n_integer + n_decimal + n_date + n_text = 0"), "empty")
        .when(expr("n_decimal + n_date + n_text = 0"), "integer")
        .when(expr("n_date + n_text = 0"), "decimal")
        .when(expr("n_integer + n_decimal + n_text = 0"), "date")
        .otherwise("text")
    )
    return (
        field_kinds.union(zero_counts)
        .groupBy("field_name")
        .agg(
            *(
                F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(
                    f"n_{kind}"
                )
                for kind in KINDS
            )
        )
        .withColumn("inferred_type", inferred_type)
    )


def _with_records(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.filter(_IS_DATA_LINE).withColumn(
        "record", evaluate_once(parse_record(col("line_text"), schema))
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each input split's starting position and line number. Only per-split aggregates are shuffled."""
    path = col("path")
    preceding_splits = (
        Window.partitionBy(path)
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = chunk_line_offset(path) + zeroifnull(
        F.sum("n_lines").over(preceding_splits)
    )
    return (
        lines.groupBy(path, "split_start")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            path,
            "split_start",
            "first_position",
            (line_offset + 1).alias("first_line_no"),
        )
    )
