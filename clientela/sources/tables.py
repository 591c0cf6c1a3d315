"""Readers for the input tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from clientela.workspace import as_pattern

CUSTOMERS_TABLE = "campaign_customers"
UPDATES_TABLE = "customer_updates"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column raises an error instead of reading as null."""
    return spark.read.parquet(as_pattern(table_path(data_dir, name)))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed customer export, before any cleaning."""
    return read_table(spark, data_dir, CUSTOMERS_TABLE)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full-record customer updates sent after the export."""
    return read_table(spark, data_dir, UPDATES_TABLE)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports: ``file_name``, ``line_no`` and ``line_text``."""
    return read_table(spark, data_dir, "campaign_file_lines")


def read_collection_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump of the raw document collection: ``doc_key`` and ``doc_json``."""
    return read_table(spark, data_dir, "raw_collection")


def read_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained lookup table of category translations."""
    return read_table(spark, data_dir, "value_translations")


def read_band_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst-defined band rules."""
    return read_table(spark, data_dir, "band_rules")
