"""Keyed document collections that support document-level inserts and deletes."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from clientela.operators.joins import join_lookup
from clientela.schema import DUMP_SCHEMA
from clientela.sinks.formats import JSON_LINES
from clientela.sinks.published import PublishedDataset


class Collection(Protocol):
    """Document store interface for synchronisation jobs. Documents are rows of ``doc_key`` and ``doc_json``."""

    def documents(self) -> DataFrame:
        """Return all current documents."""

    def change(self, deleted_keys_df: DataFrame, inserts_df: DataFrame) -> None:
        """Apply deletes and inserts, preserving the keys and content of all other documents."""


class FolderCollection:
    """A collection stored as a JSON Lines directory, with each line holding a document's key and verbatim text.

    Files are immutable, so changes are staged in ``<location>_next`` and then copied over the directory.
    An interrupted copy is retried when the collection is opened, so no documents are lost.
    """

    def __init__(self, spark: SparkSession, location: str, initial_df: DataFrame):
        self._current = PublishedDataset(spark, location, DUMP_SCHEMA, JSON_LINES)
        self._next = PublishedDataset(
            spark, f"{location.rstrip('/')}_next", DUMP_SCHEMA, JSON_LINES
        )
        if not self._current.is_finished():
            self._current.copy_from(
                self._next.read() if self._next.is_finished() else initial_df
            )

    def documents(self) -> DataFrame:
        return self._current.read()

    def change(self, deleted_keys_df: DataFrame, inserts_df: DataFrame) -> None:
        retained_df = join_lookup(
            self.documents(), deleted_keys_df, ["doc_key"], "left_anti", hot_keys=False
        )
        self._next.copy_from(retained_df.unionByName(inserts_df))
        self._current.copy_from(self._next.read())
