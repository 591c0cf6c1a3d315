"""Read a document collection dump with ``doc_key`` and ``doc_json`` columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from clientela.functions.binding import evaluate_once
from clientela.functions.json_fields import (
    parse_declared_fields,
    document_shape,
    field_types,
    field_value,
    is_json_object,
)
from clientela.schema import DUMP_SCHEMA
from clientela.workspace import stage


@dataclass(frozen=True)
class DocumentLoadResult:
    """The result of loading a dump. Both DataFrames come from a single parse."""

    accepted: DataFrame
    """``doc_key`` and the typed fields of each JSON object. A field of the wrong JSON type is null."""

    rejected: DataFrame
    """Rows whose document is not a JSON object."""


def load_documents(dump: DataFrame, schema: StructType) -> DocumentLoadResult:
    """Split a dump into typed rows and rejected documents."""
    parsed = stage(_parse(dump, schema))
    return DocumentLoadResult(
        accepted=_filter_accepted(parsed),
        rejected=parsed.filter("NOT is_object").select(*DUMP_SCHEMA.names),
    )


def parse_documents(dump: DataFrame, schema: StructType) -> DataFrame:
    """Return only the rows that :func:`load_documents` accepts, without staging the parsed data."""
    return _filter_accepted(_parse(dump, schema))


def count_field_types(dump: DataFrame) -> DataFrame:
    """Count documents by top-level field name and JSON type.

    Rows that are not JSON objects are counted with a null field name and the type 'broken'.
    Documents are pre-aggregated by shape so that each distinct shape is parsed only once.
    """
    shape = col("shape")
    shape_counts = dump.groupBy(document_shape(col("doc_json")).alias("shape")).agg(
        count("*").alias("n_docs")
    )
    malformed_entry = struct(
        lit(None).cast("string").alias("field_name"), lit("broken").alias("json_type")
    )
    fields = when(is_json_object(shape), field_types(shape)).otherwise(
        array(malformed_entry)
    )
    return (
        shape_counts.select(inline(fields), "n_docs")
        .groupBy("field_name", "json_type")
        .agg(F.sum("n_docs").alias("n_docs"))
    )


def _parse(dump: DataFrame, schema: StructType) -> DataFrame:
    """Parse each row into typed fields and an ``is_object`` flag. Keep the raw JSON only for rejected rows."""
    text = col("doc_json")
    is_object = col("is_object")
    return (
        dump.withColumn("is_object", evaluate_once(is_json_object(text)))
        .withColumn(
            "fields",
            evaluate_once(when(is_object, parse_declared_fields(text, schema))),
        )
        .select(
            "doc_key",
            is_object,
            when(~is_object, text).alias("doc_json"),
            *(
                field_value(col("fields"), field.name, field.dataType).alias(field.name)
                for field in schema
            ),
        )
    )


def _filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter("is_object").drop("is_object", "doc_json")
