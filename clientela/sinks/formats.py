"""File formats with read and write options for lossless round trips."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clientela.workspace import as_pattern, writing_unsorted

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Format:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "error",
    ) -> None:
        """Write the data files and then :data:`SUCCESS_MARKER`, even if the cluster disables success markers."""
        with writing_unsorted(df, partition_by) as writer:
            writer.options(**self.write_options).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.option("partitionOverwriteMode", "static").save(
                path, self.name, mode
            )

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str
    ) -> DataFrame:
        return spark.read.load(
            list(map(as_pattern, paths)),
            self.name,
            schema,
            **self.read_options,
            **options
        )


PARQUET = Format("parquet")

# For large, frequently rewritten tables.
ZSTD_PARQUET = Format("parquet", {"compression": "zstd"})

# One line of text per row of a single string column.
TEXT = Format("text")

# One JSON document per line, which document stores can import directly. Null fields are written explicitly.
JSON_LINES = Format("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})

# Gzip-compressed JSON Lines, since repeated field names account for most of each document's size.
# Gzip files are not splittable, so they are kept small.
GZIP_JSON_LINES = Format(
    "json",
    write_options={
        **JSON_LINES.write_options,
        "compression": "gzip",
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": "1000000",
    },
    read_options=JSON_LINES.read_options,
)

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV = Format(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so they are kept small.
        "maxRecordsPerFile": "1000000",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        # With a null sentinel that never occurs in the data, an empty field reads as null and "" as an empty string.
        "nullValue": uuid.uuid4().hex,
    },
)
