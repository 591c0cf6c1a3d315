"""Static mappings for categorical values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def translate_value(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, leaving unmapped values unchanged."""
    return coalesce(
        *(when(value == source, target) for source, target in mapping.items()), value
    )


def keep_or_other(
    value: Column, allowed_values: Collection[str], default: str
) -> Column:
    """Replace any value not in ``allowed_values``, including null, with ``default``."""
    return when(value.isin(list(allowed_values)), value).otherwise(default)
