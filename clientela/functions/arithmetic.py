"""Row totals and ratios that guard against overflow and division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
)

from clientela.functions.names import quoted


def row_total(columns: Iterable[str], data_type: str = "bigint") -> Column:
    """Sum the columns row-wise after casting each to ``data_type``. Return null if any is null."""
    return expr(" + ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide counts using integer division, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide counts, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def clipped_log1p(value: Column | str) -> Column:
    """Compute ln(1 + value), clipping negative values to 0 and preserving nulls."""
    return when(isnotnull(value), log1p(greatest(value, lit(0))))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
