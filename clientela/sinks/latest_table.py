"""A merge-on-read table that keeps the latest row per key, regardless of arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clientela.operators.changes import latest_per_key
from clientela.operators.joins import join_lookup
from clientela.sinks.stored_table import StoredTable


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends incoming rows on merge and deduplicates by key on read.

    Parts are compacted into one every ``max_parts`` merges, which bounds read amplification.
    Merges are idempotent.
    """

    table: StoredTable
    key: str
    order: Sequence[str]
    max_parts: int = 16

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Atomically upsert ``df``, skipping the write if ``label`` was already merged."""
        df = df.select(*self.table.schema.names)
        if len(self.table.parts()) < self.max_parts:
            self.table.append(self._latest(df), label)
        else:
            self.table.replace(self._latest(self.table.read().union(df)), label)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self.table.parts()
        df = self.table.read_parts(parts)
        return self._latest(df) if len(parts) > 1 else df

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each of the distinct keys in ``keys_df`` that exists in the table."""
        if not self.table.parts():
            return self.table.read()
        return self._latest(
            join_lookup(
                self.table.read(), keys_df.select(self.key), [self.key], "left_semi"
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.order)
