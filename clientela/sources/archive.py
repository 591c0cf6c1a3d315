"""Restore archived CSV exports from a table of numbered lines to files that can be reloaded.

Export sizes can be heavily skewed, so each export is restored in chunks that are written and read independently.
A chunk's folder name encodes its line offset and export: ``piece=after-line-<n>-of-<digest>``. Export names can be
any length, so the path uses a digest and the full name is stored in a ``_names`` table that file scans ignore.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lag,
    lit,
    nullif,
    regexp_extract,
    repeat,
    replace,
    sha2,
    substring,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from clientela.functions.arithmetic import floor_div
from clientela.operators.joins import join_lookup
from clientela.sources.tables import read_file_lines
from clientela.workspace import (
    as_pattern,
    checkpoint_with_metrics,
    find_paths,
    rename_owned_folder,
    run_concurrently,
    create_scratch_folder,
)

LINES_PER_CHUNK = 100_000

_CHUNK_PATH_PATTERN = r"^(.*)/pieces/piece=after-line-([0-9]+)-of-([0-9a-f]{32})/[^/]+$"


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore the exports under a new ``folder``, preserving line numbers. Missing lines are left blank."""
    line_no = col("line_no")
    line_offset = floor_div(line_no - 1, lines_per_piece) * lines_per_piece
    previous_line_no = coalesce(
        lag(line_no).over(Window.partitionBy("piece").orderBy(line_no)), line_offset
    )
    blank_lines = repeat(lit("\n"), (line_no - previous_line_no - 1).cast("int"))
    # Readers strip one leading byte order mark (BOM) per file. Add one to later chunks to preserve a line's own BOM.
    bom_prefix = when((line_no > 1) & (line_no == line_offset + 1), "\ufeff").otherwise(
        ""
    )
    digest = substring(sha2("file_name", 256), 1, 32)
    chunks = (
        lines.withColumn(
            "piece",
            concat(lit("after-line-"), line_offset.cast("string"), lit("-of-"), digest),
        )
        .withColumn("text", concat(bom_prefix, blank_lines, "line_text"))
        .sortWithinPartitions("piece", line_no)
        .select("piece", "text")
    )
    file_names = lines.select("file_name").distinct().withColumn("digest", digest)
    writes = [
        partial(chunks.write.partitionBy("piece").text, f"{folder}/pieces"),
        partial(file_names.write.parquet, f"{folder}/_names/exports"),
    ]
    run_concurrently(lines.sparkSession, writes)


def restore_new_files(lines: DataFrame, inbox: str) -> None:
    """Restore exports not yet in ``inbox``. They stay hidden from file scans until all are fully written."""
    spark = lines.sparkSession
    delivery_name = f"delivery-{uuid.uuid4().hex}"
    if existing_deliveries := find_paths(spark, f"{as_pattern(inbox)}/delivery-*"):
        lines = join_lookup(
            lines,
            _read_file_names(spark, existing_deliveries).select("file_name"),
            ["file_name"],
            "left_anti",
        )
    restore_files(lines, f"{inbox}/_{delivery_name}")
    rename_owned_folder(spark, f"{inbox}/_{delivery_name}", f"{inbox}/{delivery_name}")


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports in ``data_dir`` to a scratch folder that lasts until the application exits."""
    folder = create_scratch_folder(spark, "exports")
    restore_files(read_file_lines(spark, data_dir), folder)
    return folder


def with_export_names(files: DataFrame) -> DataFrame:
    """Add ``file_name``: the original export name if ``path`` is a chunk, otherwise its base name."""
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    archive_dir = nullif(regexp_extract(path, _CHUNK_PATH_PATTERN, 1), lit(""))
    files, metrics = checkpoint_with_metrics(files, archives=collect_set(archive_dir))
    base_name = substring_index(path, "/", -1)
    if not metrics["archives"]:
        return files.withColumn("file_name", base_name)
    file_names = _read_file_names(files.sparkSession, metrics["archives"])
    joined = files.withColumn(
        "digest", regexp_extract(path, _CHUNK_PATH_PATTERN, 3)
    ).join(file_names, "digest", "left")
    return joined.withColumn("file_name", coalesce("file_name", base_name)).drop(
        "digest"
    )


def chunk_line_offset(uri: Column) -> Column:
    """Return a chunk's line offset within its export, or 0 if the file is not a chunk."""
    return zeroifnull(regexp_extract(uri, _CHUNK_PATH_PATTERN, 2).try_cast("bigint"))


def _read_file_names(spark: SparkSession, archive_dirs: Sequence[str]) -> DataFrame:
    paths = (as_pattern(f"{folder}/_names/exports") for folder in archive_dirs)
    return (
        spark.read.schema("file_name string, digest string").parquet(*paths).distinct()
    )
