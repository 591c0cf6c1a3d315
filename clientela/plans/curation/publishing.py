"""Jobs that publish the curated table. Each job's result is read back from its own output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from clientela.operators.columns import format_dates
from clientela.operators.summaries import COUNT_COLUMN
from clientela.plans.curation.customers import curate_customers
from clientela.sinks import outputs
from clientela.sinks.document_store import DocumentStore
from clientela.workspace import new_folder_path


def export_curated_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the curated table."""
    export = outputs.curated_csv(spark, output or new_folder_path(spark, "curated-csv"))
    export.replace(curate_customers(spark, data_dir))
    return export.read()


def export_curated_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Overwrite the curated document collection, formatting the registration date as a string.

    If ``store`` is given, also overwrite its ``curated_collection`` with the published documents.
    """
    collection = outputs.curated_collection(
        spark, output or new_folder_path(spark, "curated-collection")
    )
    collection.replace(format_dates(curate_customers(spark, data_dir)))
    if store:
        store.replace("curated_collection", collection.read())
    return collection.read()


def store_curated_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the curated table partitioned by registration year, and summarize each partition.

    Each scan task writes its rows directly to the year partitions, without sorting them first.
    Repartitioning by year would limit the write to a handful of tasks.
    """
    table = outputs.curated_by_year(
        spark, output or new_folder_path(spark, "curated-by-year")
    )
    table.replace(
        curate_customers(spark, data_dir).withColumn(
            "AnoCadastro", year("Data_cadastro")
        )
    )
    return (
        table.read()
        .groupBy("AnoCadastro")
        .agg(
            count("*").alias(COUNT_COLUMN),
            F.sum("GastoTotal").alias("GastoTotal"),
            F.min("Data_cadastro").alias("first_day"),
            F.max("Data_cadastro").alias("last_day"),
        )
    )
