"""Missing-value helpers shared by all jobs. Missing means null, or NaN in a floating-point column."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull
from pyspark.sql.types import DoubleType, FloatType

from clientela.functions.names import quoted


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FloatType | DoubleType)


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether the column is null or NaN. Empty strings and zeros do not count as missing."""
    return isnull(nan_to_null(df, name))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that aggregates skip all missing values."""
    quoted_name = quoted(name)
    return expr(
        f"if(isnan({quoted_name}), NULL, {quoted_name})"
        if is_floating(df, name)
        else quoted_name
    )


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of the columns is null or NaN, in a form that supports predicate pushdown."""
    columns = list(columns)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan({quoted(name)})" for name in columns if is_floating(df, name)
    ]
    return expr(" AND ".join(predicates))


def is_finite(value: Column | str) -> Column:
    """Check for a finite value: false for either infinity and NaN (which Spark orders above it), null for null."""
    return F.abs(value) < float("inf")
