"""Persistent cache of intermediate results that lets a long-running job resume after an interruption."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from clientela.sinks.formats import SUCCESS_MARKER, PARQUET
from clientela.workspace import as_pattern, path_exists, rename_owned_folder


class ResultCache:
    """Cache of named Parquet tables under ``location``, each computed once from the files at ``input_paths``.

    Each table is written to a staging directory and committed by renaming it. Nothing is overwritten or deleted,
    so a cache built from different input files is rejected. Requires a single writer at a time and a file system
    with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, location: str, input_paths: Sequence[str]):
        self._spark = spark
        self._location = location.rstrip("/")
        fingerprint = _fingerprint(spark, input_paths)
        if self.table("inputs", lambda: fingerprint).first() != fingerprint.first():
            raise ValueError(
                f"{location} holds results of other input files; choose a new folder"
            )

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the cached table ``name``, calling ``compute`` only if no run has committed it yet."""
        table_dir = f"{self._location}/{name}"
        if not path_exists(self._spark, table_dir):
            staging_dir = f"{self._location}/_attempt-{uuid.uuid4().hex}"
            PARQUET.write(compute(), staging_dir)
            rename_owned_folder(self._spark, staging_dir, table_dir)
        elif not path_exists(self._spark, f"{table_dir}/{SUCCESS_MARKER}"):
            raise FileExistsError(
                f"{table_dir} is not a finished result; choose a new folder"
            )
        return self._spark.read.parquet(as_pattern(table_dir))


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a one-row fingerprint of the files' paths, sizes and modification times, without reading their contents."""
    files = spark.read.load(
        list(map(as_pattern, paths)), "binaryFile", recursiveFileLookup="true"
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(
        count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        digest.alias("digest"),
    )
