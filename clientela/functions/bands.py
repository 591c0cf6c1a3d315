"""Bucket numeric values into labelled ranges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


@dataclass(frozen=True)
class Band:
    """A labelled numeric range with an exclusive ``upper`` bound."""

    label: str
    lower: float
    upper: float
    includes_lower: bool = True

    def holds(self, value: Column) -> Column:
        meets_lower_bound = (
            value >= self.lower if self.includes_lower else value > self.lower
        )
        return meets_lower_bound & (value < self.upper)


def band_label(
    value: Column, bands: Sequence[Band], default: str | None = None
) -> Column:
    """Return the label of the first band containing ``value``, or ``default`` if none matches."""
    return coalesce(
        *(when(band.holds(value), band.label) for band in bands), lit(default)
    )
