"""Fault injection helpers that simulate a cluster failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit, raise_error, rand, when

from clientela.sinks.formats import Format
from clientela.sinks.stored_table import StoredTable


@contextmanager
def stopped_at(
    table: str, label: str = "", after_write: bool = False
) -> Iterator[None]:
    """Fail the enclosed job just before or after a write to ``table`` whose label starts with ``label``."""
    original_write = StoredTable._write

    def failing_write(self: StoredTable, df, kind: str, write_label: str) -> None:
        should_fail = self.location.endswith(table) and write_label.startswith(label)
        if after_write or not should_fail:
            original_write(self, df, kind, write_label)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "_write", failing_write)
        yield


@contextmanager
def stopped_while_writing(output: str) -> Iterator[None]:
    """Fail the enclosed job while it is writing to the folder whose path ends with ``output``."""
    original_write = Format.write

    def failing_write(self: Format, df, folder: str, *args) -> None:
        failing_df = df.filter(
            when(rand() < 2, raise_error(lit("stopped on purpose"))).otherwise(True)
        )
        original_write(
            self, failing_df if folder.endswith(output) else df, folder, *args
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Format, "write", failing_write)
        yield
