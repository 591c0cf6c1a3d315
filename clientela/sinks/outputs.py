"""Schemas and file formats of the published campaign datasets."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from clientela.schema import CURATED_SCHEMA, LINES_SCHEMA, RAW_SCHEMA, nullable
from clientela.sinks.formats import GZIP_JSON_LINES, CSV, JSON_LINES
from clientela.sinks.published import PublishedDataset

_CURATED_DOCUMENT_SCHEMA = nullable(
    *(
        (field.name, StringType() if field.dataType == DateType() else field.dataType)
        for field in CURATED_SCHEMA
    )
)


@dataclass(frozen=True)
class Locations:
    """Output locations of the campaign job. Each may be any path or bucket URI that Spark can write to."""

    rejected_lines: str
    wrong_headers: str
    raw_collection: str
    curated_csv: str
    curated_collection: str

    def __post_init__(self) -> None:
        if len({location.rstrip("/") for location in vars(self).values()}) < len(
            vars(self)
        ):
            raise ValueError("every output needs a location of its own")

    @classmethod
    def below(cls, base_dir: str) -> Self:
        return cls(*(f"{base_dir}/{field.name}" for field in fields(cls)))


def line_report(spark: SparkSession, location: str) -> PublishedDataset:
    """Return the dataset of CSV lines flagged for the sender to review, with file name and line number."""
    return PublishedDataset(spark, location, LINES_SCHEMA)


def raw_collection(spark: SparkSession, location: str) -> PublishedDataset:
    """Return the raw dataset, stored as JSON Lines with all 29 source columns."""
    return PublishedDataset(spark, location, RAW_SCHEMA, JSON_LINES)


def curated_collection(spark: SparkSession, location: str) -> PublishedDataset:
    """Return the curated dataset, stored as gzipped JSON Lines with the registration date as a string."""
    return PublishedDataset(spark, location, _CURATED_DOCUMENT_SCHEMA, GZIP_JSON_LINES)


def curated_csv(spark: SparkSession, location: str) -> PublishedDataset:
    """Return the curated dataset, stored as CSV with a header in each file."""
    return PublishedDataset(spark, location, CURATED_SCHEMA, CSV)


def curated_by_year(spark: SparkSession, location: str) -> PublishedDataset:
    """Return the curated dataset, stored as Parquet partitioned by registration year (``AnoCadastro``)."""
    schema_with_year = StructType(
        [*CURATED_SCHEMA, StructField("AnoCadastro", IntegerType())]
    )
    return PublishedDataset(
        spark, location, schema_with_year, partition_by=["AnoCadastro"]
    )
