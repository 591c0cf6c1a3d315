"""Helpers for quoting column names in SQL and listing them in reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
