"""Load and audit the raw document collection, which stores uncleaned exports so they can be reprocessed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, least, lit, when

from clientela.plans.loading.csv_exports import build_quarantine_writes
from clientela.schema import DUMP_SCHEMA, RAW_SCHEMA
from clientela.sinks.document_store import DocumentStore
from clientela.sinks.formats import TEXT
from clientela.sinks.outputs import Locations, raw_collection
from clientela.sinks.published import PublishedDataset
from clientela.sources.archive import restore_archive
from clientela.sources.csv_files import load_files, parse_lines
from clientela.sources.documents import (
    count_field_types,
    load_documents,
    parse_documents,
)
from clientela.sources.tables import read_collection_dump, read_file_lines
from clientela.workspace import new_folder_path, run_concurrently, ensure_min_partitions


def restore_previous_load(
    spark: SparkSession, data_dir: str, locations: Locations
) -> str:
    """Restore the exports and return their directory. Seed the raw collection from the dump if not yet published."""
    collection = PublishedDataset(
        spark, locations.raw_collection, DUMP_SCHEMA[1:], TEXT
    )
    actions = [partial(restore_archive, spark, data_dir)]
    if not collection.is_finished():
        actions.append(
            partial(collection.copy_from, read_collection_dump(spark, data_dir))
        )
    return run_concurrently(spark, actions)[0]


def land_files(spark: SparkSession, input_dir: str, locations: Locations) -> DataFrame:
    """Overwrite the raw collection with one document per well-formed line in ``input_dir``, and read it back."""
    load_result = load_files(spark, input_dir, RAW_SCHEMA)
    collection = raw_collection(spark, locations.raw_collection)
    run_concurrently(
        spark,
        [
            partial(collection.copy_from, load_result.accepted),
            *build_quarantine_writes(spark, load_result, locations),
        ],
    )
    return collection.read()


def land_raw_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Fully overwrite the collection restored from the dump with the archived exports.

    If ``store`` is given, its ``raw_collection`` is overwritten with the same documents.
    """
    locations = Locations.below(output or new_folder_path(spark, "landing"))
    landed = land_files(
        spark, restore_previous_load(spark, data_dir, locations), locations
    )
    if store:
        store.replace("raw_collection", landed)
    return landed


def read_raw_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the dump as typed raw rows, quarantining documents that are not JSON objects in ``rejected_documents``."""
    output = output or new_folder_path(spark, "collection")
    load_result = load_documents(
        ensure_min_partitions(read_collection_dump(spark, data_dir)), RAW_SCHEMA
    )
    PublishedDataset(spark, f"{output}/rejected_documents", DUMP_SCHEMA).copy_from(
        load_result.rejected
    )
    return load_result.accepted


def collection_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by field name and JSON type to detect schema drift."""
    return count_field_types(read_collection_dump(spark, data_dir))


def reconcile(file_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ID's row count on both sides and whether the two sets of distinct rows match.

    Uses two aggregations instead of a join so that skewed IDs benefit from map-side partial aggregation.
    """

    def with_source_counts(df: DataFrame, is_file: bool) -> DataFrame:
        count_columns = {
            "n_file_rows": lit(int(is_file)),
            "n_documents": lit(int(not is_file)),
        }
        return df.select(*RAW_SCHEMA.names).withColumns(count_columns)

    n_file_rows = col("n_file_rows")
    n_documents = col("n_documents")
    totals = F.sum(n_file_rows).alias("n_file_rows"), F.sum(n_documents).alias(
        "n_documents"
    )
    distinct_rows = (
        with_source_counts(file_rows, True)
        .union(with_source_counts(documents, False))
        .groupBy(*RAW_SCHEMA.names)
        .agg(*totals)
    )
    is_on_both_sides = least(n_file_rows, n_documents) > 0
    counts_by_id = (
        distinct_rows.dropna(subset="ID")
        .groupBy("ID")
        .agg(*totals, bool_and(is_on_both_sides).alias("agree"))
    )
    outcome = (
        when(n_documents == 0, "only_files")
        .when(n_file_rows == 0, "only_collection")
        .when(col("agree"), "same")
        .otherwise("changed")
    )
    return counts_by_id.select("ID", outcome.alias("outcome"), n_file_rows, n_documents)


def reconcile_files_with_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the archived exports would change each customer in the collection dump."""
    documents = parse_documents(
        ensure_min_partitions(read_collection_dump(spark, data_dir)), RAW_SCHEMA
    )
    return reconcile(
        parse_lines(
            ensure_min_partitions(read_file_lines(spark, data_dir)), RAW_SCHEMA
        ),
        documents,
    )
