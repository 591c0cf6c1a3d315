"""Datasets published at a fixed path, readable by any tool that supports their file format."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientela.functions.names import quoted
from clientela.operators.columns import empty_table
from clientela.sinks.formats import SUCCESS_MARKER, PARQUET, Format
from clientela.workspace import as_pattern, find_paths, path_exists, staged


@dataclass(frozen=True)
class PublishedDataset:
    """A dataset stored directly at ``location``. Concurrent writers are not supported.

    Writes use Spark's overwrite mode, which removes the previous data and any files from a failed attempt.
    Spark writes the ``_SUCCESS`` marker last. If a write is interrupted before then, rerun it to recover.
    """

    spark: SparkSession
    location: str
    schema: StructType
    format: Format = PARQUET
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset. If it exists, stage ``df`` first so that a failed computation leaves it intact."""
        with staged(df) if self.is_finished() else nullcontext(df) as source_df:
            self.copy_from(source_df)

    def copy_from(self, source_df: DataFrame) -> None:
        """Overwrite the dataset with materialized rows. Raise if the folder contains unrelated files."""
        allowed_prefixes = (
            "part-",
            ".",
            SUCCESS_MARKER,
            "_temporary",
            *(f"{name}=" for name in self.partition_by),
        )
        for path in find_paths(self.spark, f"{as_pattern(self.location)}/*"):
            if not path.rpartition("/")[2].startswith(allowed_prefixes):
                raise FileExistsError(
                    f"{path} is not part of an earlier output; give the output a folder of its own"
                )
        self.format.write(
            source_df.select(*map(quoted, self.schema.names)),
            self.location,
            self.partition_by,
            "overwrite",
        )

    def is_finished(self) -> bool:
        return path_exists(self.spark, f"{self.location}/{SUCCESS_MARKER}")

    def read(self) -> DataFrame:
        """Read the dataset from its location. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        if not self.is_finished():
            raise FileNotFoundError(f"{self.location} holds no finished output")
        if self.partition_by and not find_paths(
            self.spark, f"{as_pattern(self.location)}/*=*"
        ):
            return empty_table(self.spark, self.schema)
        return self.format.read(self.spark, [self.location], self.schema)
