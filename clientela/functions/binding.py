"""Helpers to avoid recomputing expensive expressions, which Spark inlines at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a select so that downstream filters reuse it instead of recomputing it."""
    return explode_outer(array(value))
