"""Operators for schema enforcement, missing-value handling and reshaping columns into rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack
from pyspark.sql.types import DateType, StructType

from clientela.functions.missing import is_complete, is_floating, nan_to_null
from clientela.functions.names import quoted


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by its declared schema."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema``, dropping all others except ``passthrough_cols``.

    Columns are resolved by name, regardless of case or position. ``renames`` maps a name in ``df``
    to its name in the schema.
    """
    source_by_target = {target: source for source, target in (renames or {}).items()}
    actual_names = {name.lower(): name for name in df.columns}
    source_cols = [source_by_target.get(field.name, field.name) for field in schema]
    if missing_cols := [
        name for name in source_cols if name.lower() not in actual_names
    ]:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_cols)}"
        )
    cast_exprs = (
        f"CAST({quoted(actual_names[source.lower()])} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for source, field in zip(source_cols, schema)
    )
    return df.selectExpr(*map(quoted, passthrough_cols), *cast_exprs)


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (all columns by default)."""
    return df.filter(is_complete(df, df.columns if cols is None else cols))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: nan_to_null(df, name) for name in df.columns if is_floating(df, name)}
    )


def format_dates(df: DataFrame) -> DataFrame:
    """Cast date columns to yyyy-MM-dd strings, for sinks that have no date-only type."""
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return df.withColumns({name: col(name).cast("string") for name in date_cols})


def inline_rows(
    cols: Sequence[str], rows: Iterable[Sequence[Column | str | float | None]]
) -> Column:
    """Build a ``stack`` expression that emits one row per entry of ``rows``, with columns ``cols``.

    Python values become literals. Inside ``agg`` the values may be aggregates, which unpivots
    metrics computed in a single pass into long format.
    """
    rows = list(rows)
    return stack(lit(len(rows)), *(lit(value) for row in rows for value in row)).alias(
        *cols
    )


def literal_table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[str | float | None]]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    return conform_to_schema(
        spark.range(1, numPartitions=1).select(inline_rows(schema.names, rows)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )
