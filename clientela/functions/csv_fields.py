"""Strict parsing of CSV lines and their fields.

Spark's CSV reader silently repairs malformed quoting, supports only one null token and cannot distinguish
a wrong field count from an invalid value. Quarantining has to handle all three, so only clearly valid
lines take the fast path through that reader. The rest are validated field by field.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_csv,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from clientela.functions.binding import let
from clientela.functions.dates import parse_day_first_date
from clientela.functions.missing import is_finite

# Null tokens commonly written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

KINDS = ("missing", "integer", "decimal", "date", "text")

# Possessive quantifiers keep matching time linear and stack depth constant for fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_NON_LEAP_DAY_MONTH_PATTERN = "(?:0[1-9]|1[0-9]|2[0-8])-02|(?:0[1-9]|[12][0-9]|30)-(?:0[13-9]|1[0-2])|31-(?:0[13578]|1[02])"

# Fast-path patterns by type: values that always parse and need no unquoting, trimming or null-token lookup.
_PLAIN_VALUE_PATTERNS = {
    "smallint": "-?[0-9]{1,4}+",
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "float": r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
    "date": f"(?:{_NON_LEAP_DAY_MONTH_PATTERN})-20[0-9][0-9]",
    "string": f"(?!(?:{'|'.join(map(re.escape, MISSING_TOKENS))})(?:,|\\z))[A-Za-z0-9][A-Za-z0-9 _-]*+",
}


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct of typed ``values`` and ``bad_fields``, the names of any unparseable fields.

    Return null if the quoting is malformed or the field count does not match the schema.
    """
    fast_path_pattern = ",".join(
        f"(?:{_PLAIN_VALUE_PATTERNS.get(field.dataType.simpleString(), '')})?+"
        for field in schema
    )
    fast_path_record = _record_struct(
        from_csv(line, schema.toDDL(), {"dateFormat": "dd-MM-yyyy"}), lit("")
    )
    validated_record = let(
        split_fields(line),
        lambda fields: when(
            size(fields) == len(schema), _parse_and_validate_fields(fields, schema)
        ),
    )
    return when(line.rlike(rf"^{fast_path_pattern}\z"), fast_path_record).otherwise(
        validated_record
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, converting null tokens to null. Return null for malformed quoting."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, unquote),
    )
    return transform(fields, lambda field: when(~field.isin(*MISSING_TOKENS), field))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_day_first_date(text)
        case IntegralType():
            return when(
                text.rlike(_INTEGER_PATTERN), text.try_cast(data_type.simpleString())
            )
        case FractionalType():
            number = text.try_cast(data_type.simpleString())
            return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    raise TypeError(f"a CSV field cannot be read as {data_type.simpleString()}")


def line_shape(line: Column) -> Column:
    """Normalize plain integers to 0 and plain dates to a fixed date, so that most lines become identical.

    The field count and inferred field kinds are preserved.
    """
    for pattern, placeholder in {
        "[0-9]++": "0",
        _PLAIN_VALUE_PATTERNS["date"]: "01-01-2000",
    }.items():
        line = regexp_replace(line, f"(?<![^,]){pattern}(?![^,])", placeholder)
    return line


def infer_field_kind(text: Column) -> Column:
    """Return the first of ``KINDS`` that matches the field, regardless of its declared type."""
    return (
        when(text.isNull(), "missing")
        .when(text.rlike(_INTEGER_PATTERN), "integer")
        .when(text.rlike(_DECIMAL_PATTERN), "decimal")
        .when(parse_day_first_date(text).isNotNull(), "date")
        .otherwise("text")
    )


def _parse_and_validate_fields(fields: Column, schema: StructType) -> Column:
    """Build a record from one field per schema column, first normalizing each to its type's canonical string."""
    types_by_name = {field.dataType.simpleString(): field.dataType for field in schema}

    def normalize_field(text: Column, type_name: Column) -> Column:
        branches = (
            when(
                type_name == name, parse_field(text, types_by_name[name]).cast("string")
            )
            for name in types_by_name
        )
        return coalesce(*branches)

    def build_record(normalized: Column) -> Column:
        values = struct(*(get(normalized, i) for i in range(len(schema)))).cast(schema)
        bad_fields = F.filter(
            lit(schema.names),
            lambda _, i: normalized[i].isNull() & fields[i].isNotNull(),
        )
        return _record_struct(values, array_join(bad_fields, ","))

    return let(
        zip_with(
            fields,
            lit([field.dataType.simpleString() for field in schema]),
            normalize_field,
        ),
        build_record,
    )


def _record_struct(values: Column, bad_fields: Column) -> Column:
    return struct(values.alias("values"), bad_fields.alias("bad_fields"))
