"""A table hash-partitioned by key, so lookups and merges access only the relevant buckets."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from clientela.functions.missing import is_complete
from clientela.operators.changes import latest_per_key
from clientela.operators.joins import Lookup
from clientela.sinks.stored_table import StoredTable, list_partition_folders
from clientela.workspace import MAX_OPEN_FILES, staged

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8

# Every merge adds files to a bucket. Above this threshold, the next merge compacts them.
MAX_FILES_PER_BUCKET = 100

# Without a rebalance, each task writes one file per bucket. Capping tasks allows many merges before compaction.
MAX_WRITE_TASKS = 36


@dataclass(frozen=True)
class BucketedTable:
    """A copy-on-write table with partitions like ``bucket=3of8``, each read from the latest write containing it.

    Reads are therefore plain scans. The bucket count is chosen when the table is replaced.
    During a merge, unchanged rows are copied by the task that reads them, without a shuffle.
    """

    table: StoredTable
    keys: Sequence[str]

    def replace(self, df: DataFrame, expected_rows: int, label: str = "") -> None:
        """Atomically overwrite the table with ``df``, shuffling only if a task cannot write to all buckets."""
        n_buckets = max(MIN_BUCKETS, math.ceil(expected_rows / ROWS_PER_BUCKET))
        self._writer().replace(self._newly_in_buckets(df, n_buckets), label)

    def merge(
        self, rows: DataFrame, order_cols: Sequence[str], label: str = ""
    ) -> None:
        """Atomically upsert ``rows``, keeping the latest row by ``order_cols`` for each incoming key.

        Only affected buckets are rewritten. Existing rows with nulls in ``order_cols`` are treated as oldest,
        and ties go to the incoming row.
        """
        if self.table.holds(label):
            return
        (key,) = self.keys
        with staged(
            latest_per_key(rows.select(*self.table.schema.names), key, order_cols)
        ) as incoming_df:
            changed_keys = Lookup.of(incoming_df.select(key))
            existing_df = self.read_around(incoming_df)
            n_buckets = _count_buckets(self._folders())
            needs_compaction = _is_fragmented(existing_df)
            is_versioned = is_complete(existing_df, order_cols)
            versioned_df = existing_df.filter(is_versioned)
            use_fast_path = (
                not needs_compaction
                and len(self.table.parts()) <= 1
                and versioned_df.isEmpty()
            )
            candidates_df, unchanged_df = changed_keys.screen(
                existing_df, [key], exact_if_small=True
            )
            if not (use_fast_path or needs_compaction):
                # Write versioned and unversioned rows to separate files so scans can skip files using their statistics.
                unchanged_df = unchanged_df.filter(~is_versioned).union(
                    unchanged_df.filter(is_versioned)
                )
            bucketed_df = self._in_buckets(
                unchanged_df, n_buckets, gather=needs_compaction
            )
            to_shuffle_df = _find_false_positive_rows(candidates_df, changed_keys, key)
            if use_fast_path:
                bucketed_df = bucketed_df.union(
                    self._newly_in_buckets(incoming_df, n_buckets)
                )
            else:
                matched_df = changed_keys.join_few(
                    versioned_df, [key], "left_semi", hot_keys=False
                )
                combined_df = matched_df.withColumn("_is_new", lit(False)).union(
                    incoming_df.withColumn("_is_new", lit(True))
                )
                to_shuffle_df = to_shuffle_df.union(
                    latest_per_key(combined_df, key, [*order_cols, "_is_new"]).drop(
                        "_is_new"
                    )
                )
            self._writer().append(
                bucketed_df.union(
                    self._in_buckets(to_shuffle_df, n_buckets, gather=True)
                ),
                label,
            )

    def read(self) -> DataFrame:
        return self.table.read_parts(list(self._folders().values()))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys in ``keys_df`` hash to."""
        folders = self._folders()
        buckets = (
            keys_df.select(self._bucket(_count_buckets(folders))).distinct().collect()
        )
        return self.table.read_parts(
            [folders[bucket] for (bucket,) in buckets if bucket in folders]
        )

    def _folders(self) -> dict[str, str]:
        versions = list_partition_folders(self.table.spark, self.table.location)
        return {bucket: folders[-1] for bucket, folders in versions.items()}

    def _bucket(self, n_buckets: int) -> Column:
        key_cols = (col(key).cast(self.table.schema[key].dataType) for key in self.keys)
        return concat(
            pmod(xxhash64(*key_cols), lit(n_buckets)).cast("string"),
            lit(f"of{n_buckets}"),
        )

    def _in_buckets(self, df: DataFrame, n_buckets: int, gather: bool) -> DataFrame:
        """Add the bucket column and rebalance by it if ``gather`` is set.

        Unlike a repartition, a rebalance lets several tasks write the bucket of a hot key.
        """
        bucketed_df = df.withColumn("bucket", self._bucket(n_buckets))
        return bucketed_df.hint("rebalance", "bucket") if gather else bucketed_df

    def _newly_in_buckets(self, df: DataFrame, n_buckets: int) -> DataFrame:
        needs_rebalance = n_buckets >= MAX_OPEN_FILES
        return self._in_buckets(
            df if needs_rebalance else df.coalesce(MAX_WRITE_TASKS),
            n_buckets,
            needs_rebalance,
        )

    def _writer(self) -> StoredTable:
        return replace(self.table, partition_by=["bucket"])


def _count_buckets(folders: dict[str, str]) -> int:
    return next((int(bucket.partition("of")[2]) for bucket in folders), MIN_BUCKETS)


def _find_false_positive_rows(
    rows: DataFrame, changed_keys: Lookup, key: str
) -> DataFrame:
    """Return the ``rows`` that passed the pre-filter but whose key is unchanged; empty if the filter was exact.

    False positives are rare. For nearly all other rows, only the key column is shuffled.
    """
    if changed_keys.is_small:
        return rows.limit(0)
    unchanged_keys_df = changed_keys.join(
        rows.select(key).distinct(), [key], "left_anti", hot_keys=False
    )
    return Lookup.of(unchanged_keys_df).join_few(rows, [key], "left_semi")


def _is_fragmented(df: DataFrame) -> bool:
    files_per_bucket = Counter(file.rpartition("/")[0] for file in df.inputFiles())
    return files_per_bucket.total() > MAX_FILES_PER_BUCKET * len(files_per_bucket)
