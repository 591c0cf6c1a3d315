"""Strict parsing of the top-level fields of a JSON document.

Spark's JSON reader is lenient in two ways that would hide data quality issues in a collection:

* It coerces any value to a requested string type, so the number 5 and the string "5" are indistinguishable.
  Every string is therefore *marked* with a leading space, inserted after each unescaped quote. After a
  closing quote this is harmless whitespace, and the first character of a parsed value now identifies its type.
* It ignores trailing content after the first value. The document is therefore parsed as the first element
  of an array, and must be followed immediately by a sentinel element with a random key.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from clientela.functions.binding import let
from clientela.functions.dates import iso_date

_STRING_MARKER = " "
_END_SENTINEL = f"end{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# Matches a field whose entire value is a simple string or number. Group 1 captures the string's opening quote.
_SIMPLE_VALUE_PATTERN = (
    r'":(?<=\w":) ?+(?:(")[\w :.-]*+"|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+)(?=[,}])'
)


def is_json_object(document: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Values are validated but not converted."""
    wrapped = concat(lit("["), document, lit(f',{{"{_END_SENTINEL}":0}}]'))
    elements = from_json(
        wrapped,
        ArrayType(StructType([StructField(_END_SENTINEL, IntegerType())])),
        _STRICT_JSON_OPTIONS,
    )
    return document.rlike(r"^\s*+\{") & get(elements, 1)[_END_SENTINEL].isNotNull()


def parse_declared_fields(document: Column, schema: StructType) -> Column:
    """Parse the fields declared in ``schema`` from a valid document into a struct for :func:`field_value`."""
    marked_fields = [
        StructField(
            _STRING_MARKER + field.name,
            field.dataType if isinstance(field.dataType, NumericType) else StringType(),
        )
        for field in schema
    ]
    return from_json(
        _mark_strings(document), StructType(marked_fields), _STRICT_JSON_OPTIONS
    )


def field_value(fields: Column, name: str, data_type: DataType) -> Column:
    """Extract a field from :func:`parse_declared_fields`; null if absent, of the wrong JSON type or out of range.

    Dates must be strings starting with yyyy-MM-dd, optionally wrapped as ``{"$date": ...}``.
    """
    value = fields[_STRING_MARKER + name]
    match data_type:
        case NumericType():
            return value
        case StringType():
            return when(value.startswith(_STRING_MARKER), _strip_marker(value))
        case DateType():
            text = when(
                value.startswith("{"),
                from_json(value, _STRING_MAP_TYPE)[_STRING_MARKER + "$date"],
            ).otherwise(value)
            return let(regexp_extract(text, f"^{_STRING_MARKER}(.{{10}})", 1), iso_date)
    raise TypeError(f"a JSON value cannot be read as {data_type.simpleString()}")


def field_types(document: Column) -> Column:
    """Return an array with the ``field_name`` and ``json_type`` of each top-level field of a valid document.

    For duplicate keys only the last value is kept, consistent with :func:`field_value`.
    """

    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1,
        )

    def describe_field(entry: Column) -> Column:
        return struct(
            _strip_marker(entry["key"]).alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        )

    reversed_entries = reverse(
        map_entries(
            from_json(_mark_strings(document), _STRING_MAP_TYPE, _STRICT_JSON_OPTIONS)
        )
    )
    return transform(let(reversed_entries, deduplicate_by_key), describe_field)


def document_shape(document: Column) -> Column:
    """Normalize simple numbers to 0 and simple strings to "0", so that most documents become identical.

    Field names, JSON types and the document's validity are unchanged.
    """
    return regexp_replace(document, _SIMPLE_VALUE_PATTERN, r'":$1\0$1')


def _mark_strings(document: Column) -> Column:
    all_quotes_marked = replace(document, lit('"'), lit('"' + _STRING_MARKER))
    unescaped_quotes_marked = replace(
        all_quotes_marked, lit('\\"' + _STRING_MARKER), lit('\\"')
    )
    return when(document.contains("\\"), unescaped_quotes_marked).otherwise(
        all_quotes_marked
    )


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
