"""Internal tables for batch and streaming jobs, with atomic overwrite and append.

Every write goes to a new numbered subfolder and is committed once Spark writes its ``_SUCCESS`` marker.
The table consists of the latest ``full`` (overwrite) commit plus any later ``more`` (append) commits::

    alerts/000001_full__3f9a01c2/      superseded
    alerts/000002_full__77d0b5e4/      interrupted: no marker, never read
    alerts/000002_full__c41e9a70/      current

A failure therefore leaves either the old version or the new one. Superseded data is retained until the next commit
so that in-flight reads can finish. A run then deletes only the folders it wrote; :func:`obsolete_folders` lists those
left by earlier runs. Concurrent writers are not supported. For external outputs, see :mod:`clientela.sinks.published`.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientela.functions.names import quoted
from clientela.operators.columns import empty_table
from clientela.sinks.formats import SUCCESS_MARKER, PARQUET, Format
from clientela.workspace import as_pattern, find_paths, remove_owned_folder

_LABEL_PATTERN = r"[A-Za-z0-9-]*"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)_(?P<kind>full|more)_(?P<label>{_LABEL_PATTERN})_[0-9a-f]{{8}}"
)

# Paths of the folders written by this run, keyed by folder name.
_owned_folders: dict[str, str] = {}


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``location`` with a declared schema and file format.

    Once the table has ``max_parts`` parts, the next append compacts them into one. ``partition_by`` names an
    extra column to partition each write by; a new partition supersedes earlier ones with the same value.
    """

    spark: SparkSession
    location: str
    schema: StructType
    format: Format = PARQUET
    partition_by: Sequence[str] = ()
    max_parts: int | None = None

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Skip the write if a current commit already has this label."""
        self._write(df, "full", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table. Skip the write if a current commit already has this label."""
        if self.max_parts and len(self.parts()) >= self.max_parts:
            self.replace(
                self.read().union(df.select(*map(quoted, self.schema.names))), label
            )
        else:
            self._write(df, "more", label)

    def read(self) -> DataFrame:
        """Read the current snapshot, which the next write does not affect. It is empty before the first write."""
        return self.read_parts(self.parts())

    def parts(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        return current_folders(self.spark, self.location)

    def read_parts(self, parts: list[str]) -> DataFrame:
        """Read all files in the given folders recursively."""
        if parts:
            return self.format.read(
                self.spark, parts, self.schema, recursiveFileLookup="true"
            )
        return empty_table(self.spark, self.schema)

    def labels(self) -> list[str]:
        """Return the commit labels in the current snapshot, oldest first."""
        return [
            commit.label
            for commit in _current(_list_commits(self.spark, self.location))
            if commit.label
        ]

    def holds(self, label: str) -> bool:
        return label in self.labels()

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits and hyphens: {label!r}"
            )
        if self.holds(label):
            return
        commits = _list_commits(self.spark, self.location)
        obsolete = obsolete_folders(self.spark, self.location)
        name = f"{commits[-1].number + 1 if commits else 1:06d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        folder = f"{self.location}/{name}"
        self.format.write(
            df.select(*map(quoted, self.schema.names), *self.partition_by),
            folder,
            self.partition_by,
        )
        if not any(part.endswith(name) for part in self.parts()):
            raise FileNotFoundError(
                f"the write to {folder} has finished but cannot be found"
            )
        _owned_folders[name] = folder
        for obsolete_folder in obsolete:
            _remove_if_owned(self.spark, obsolete_folder)


def current_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the commit folders in a table's current snapshot."""
    return [commit.folder for commit in _current(_list_commits(spark, location))]


def list_partition_folders(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Map each partition value to its folders in the current commits. The last folder supersedes the others."""
    folders = defaultdict(list)
    for commit_folder in current_folders(spark, location):
        for folder in find_paths(spark, f"{as_pattern(commit_folder)}/*=*"):
            folders[folder.rpartition("=")[2]].append(folder)
    return dict(folders)


def obsolete_folders(spark: SparkSession, location: str) -> list[str]:
    """List superseded partitions and superseded or aborted writes, excluding any write that may be in progress."""
    current = _current(_list_commits(spark, location))
    all_writes = (
        _parse_commits(find_paths(spark, f"{as_pattern(location)}/*"))
        if current
        else []
    )
    obsolete = [
        write.folder
        for write in all_writes
        if write.number <= current[-1].number and write not in current
    ]
    return obsolete + [
        folder
        for folders in list_partition_folders(spark, location).values()
        for folder in folders[:-1]
    ]


def _remove_if_owned(spark: SparkSession, folder: str) -> None:
    parent, name = folder.split("/")[-2:]
    if name in _owned_folders:
        remove_owned_folder(spark, _owned_folders.pop(name))
    elif parent in _owned_folders:
        remove_owned_folder(spark, f"{_owned_folders[parent]}/{name}")


def _current(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        ) :
    ]


def _list_commits(spark: SparkSession, location: str) -> list[_Commit]:
    markers = find_paths(spark, f"{as_pattern(location)}/*/{SUCCESS_MARKER}")
    return _parse_commits([marker.rpartition("/")[0] for marker in markers])


def _parse_commits(folders: Sequence[str]) -> list[_Commit]:
    matches = (
        (_FOLDER_NAME_PATTERN.fullmatch(folder.rpartition("/")[2]), folder)
        for folder in folders
    )
    return sorted(
        _Commit(int(match["number"]), match["kind"], match["label"], folder)
        for match, folder in matches
        if match
    )
