"""Column-level profiling statistics, each computed in a single pass."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    size,
    split,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from clientela.functions.arithmetic import percent
from clientela.functions.missing import is_finite, is_missing, nan_to_null
from clientela.functions.names import names_where
from clientela.operators.columns import inline_rows
from clientela.operators.summaries import COUNT_COLUMN, count_by, share_by
from clientela.workspace import checkpoint


def profile_columns(
    df: DataFrame, **statistics: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its ``field_name`` and the given aggregates, treating NaN as null."""
    values = {name: nan_to_null(df, name) for name in df.columns}
    rows = (
        (name, *(statistic(value) for statistic in statistics.values()))
        for name, value in values.items()
    )
    return df.agg(inline_rows(["field_name", *statistics], rows))


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the missing and non-missing values in each column."""
    n_rows = count("*")
    return profile_columns(
        df, n_missing=lambda value: n_rows - count(value), n_present=count
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Flag columns with at most one distinct value, without shuffling the values.

    A column is constant if its minimum and maximum 64-bit hashes are equal. Taking min and max of raw
    strings would disable codegen for the whole aggregation.
    """

    def is_constant(value: Column) -> Column:
        hashed = when(isnotnull(value), xxhash64(value))
        return equal_null(F.min(hashed), F.max(hashed))

    n_rows = count("*")
    return profile_columns(
        df, is_constant=is_constant, n_missing=lambda value: n_rows - count(value)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``field_name`` and ``value`` for the given columns, including nulls."""
    return df.unpivot([], list(columns), "field_name", "value").transform(
        count_by("field_name", "value")
    )


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null or NaN."""
    return df.filter(is_missing(df, column))


def missing_share_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's row count and the count and percentage of rows where ``column`` is missing."""
    n_rows = count("*")
    n_missing = count_if(is_missing(df, column))
    return df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        percent(n_missing, n_rows).alias("pct_missing"),
    )


def mean_shifts(df: DataFrame, is_kept: Column, columns: Sequence[str]) -> DataFrame:
    """Compare the count and mean of each numeric column's finite values between kept and dropped rows.

    ``shift`` is the dropped mean minus the kept mean, in standard deviations of the kept rows.
    """
    unpivoted = df.withColumn("_is_kept", is_kept).unpivot(
        "_is_kept",
        [col(name).cast("double").alias(name) for name in columns],
        "field_name",
        "value",
    )
    finite_value = when(is_finite("value"), col("value"))
    kept_value = when(col("_is_kept"), finite_value)
    dropped_value = when(~col("_is_kept"), finite_value)
    return unpivoted.groupBy("field_name").agg(
        count(kept_value).alias("n_kept"),
        count(dropped_value).alias("n_dropped"),
        avg(kept_value).alias("mean_kept"),
        avg(dropped_value).alias("mean_dropped"),
        try_divide(avg(dropped_value) - avg(kept_value), stddev_pop(kept_value)).alias(
            "shift"
        ),
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return each observed combination of missing columns with its row count and percentage of all rows."""
    pattern = names_where({name: is_missing(df, name) for name in sorted(df.columns)})
    # Checkpoint first: pushing the filter below down into the scan would force a second scan for the total.
    counts = checkpoint(
        df.select(pattern.alias("missing_fields")).transform(share_by("missing_fields"))
    )
    n_fields = size(split("missing_fields", ",")).alias("n_fields")
    return counts.filter(col("missing_fields") != "").select(
        "missing_fields", n_fields, COUNT_COLUMN, "pct"
    )
