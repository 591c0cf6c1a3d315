"""Find which of each document's hashed keys also occur elsewhere in the corpus.

A corpus has about one key per word, and most keys are unique. Shuffling one row per key, then again to join the
counts back, would move many times the corpus size. Instead, documents are partitioned into blocks of bounded size.
Each block sends every distinct key once, packed into four bytes, to the bucket that aggregates it, and receives only
the duplicate keys back. Even a hot key found in a third of all documents therefore costs one entry per block.
There are as many buckets as blocks, so beyond a few terabytes each message holds few keys and packing saves less.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientela.llm.arrays import from_binary, segment_ids, run_starts, to_binary
from clientela.llm.tasks import choose_group_count, group_evenly, assign_group

BLOCK_BYTES = 8 * 1024 * 1024

_KEY_FILTER_SIZE = 1 << 22

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class SharedKeys:
    """The keys of one block that occur more than once in the corpus.

    A key is identified by its bucket plus 32 bits. About one key in 3,000 therefore collides with another,
    consistently across blocks, so counts may be overestimated but are never underestimated.
    """

    n_buckets: int
    tally: Columns

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, Columns]:
        """Return the indices of the shared keys in ``keys``, with each one's count ``n`` and first occurrence."""
        shared_keys = self.tally["key"]
        key_filter = np.zeros(_KEY_FILTER_SIZE, bool)
        key_filter[shared_keys.view(np.int64) & (_KEY_FILTER_SIZE - 1)] = True
        candidate_indices = np.flatnonzero(
            key_filter[keys.view(np.int64) & (_KEY_FILTER_SIZE - 1)]
        )
        candidate_keys = _bucket_keys(keys[candidate_indices], self.n_buckets)
        rows = np.minimum(
            np.searchsorted(shared_keys, candidate_keys), len(shared_keys) - 1
        )
        is_match = shared_keys[rows] == candidate_keys
        return candidate_indices[is_match], _take(self.tally, rows[is_match])


def map_with_shared_keys(
    texts: DataFrame,
    n_bytes: int,
    extract_keys: Callable[[pa.Table], Columns],
    map_block: Callable[[pa.Table, SharedKeys], pa.Table],
    schema: str,
    with_places: bool = False,
) -> DataFrame:
    """Call ``map_block`` on each block of ``texts``, passing the block's keys that are duplicated in the corpus.

    ``extract_keys`` returns every occurrence of a 64-bit ``key`` in a block. If ``with_places`` is set, it must also
    return each occurrence's ``doc_id`` and ``position``. Each key's first occurrence is then reported too, and the
    document containing it counts only once. ``again`` flags whether the key repeats within that document.
    Block assignment depends only on ids, so tasks are safe to retry.
    """
    location_dtypes = {"doc_id": np.int64, "position": np.int32, "again": np.bool_}
    dtypes = {"key": np.uint32, "n": np.int64} | (
        location_dtypes if with_places else {}
    )
    message_schema = "receiver int, sender int, " + ", ".join(
        f"{name} binary" for name in dtypes
    )
    n_blocks = choose_group_count(texts.sparkSession, n_bytes, BLOCK_BYTES)

    def build_requests(block: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        occurrences = extract_keys(docs)
        occurrences |= {
            "key": _bucket_keys(occurrences["key"], n_blocks),
            "n": np.ones(len(occurrences["key"]), np.int64),
        }
        key_stats, _ = _aggregate_keys(occurrences)
        return _pack_messages(
            key_stats, (key_stats["key"] >> 32).astype(np.int32), block[0], dtypes
        )

    def build_responses(bucket: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
        partial_stats, block_ids = _unpack_messages(requests, dtypes)
        key_stats, inverse_indices = _aggregate_keys(partial_stats)
        is_shared = (key_stats["n"] > 1)[inverse_indices]
        return _pack_messages(
            _take(key_stats, inverse_indices[is_shared]),
            block_ids[is_shared],
            bucket[0],
            dtypes,
        )

    def process_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
        key_stats, bucket_ids = _unpack_messages(responses.sort_by("sender"), dtypes)
        return map_block(
            docs,
            SharedKeys(
                n_blocks,
                key_stats
                | {"key": bucket_ids.astype(np.uint64) << 32 | key_stats["key"]},
            ),
        )

    blocks = group_evenly(
        texts.withColumn("block", assign_group(n_blocks, "doc_id")), "block", n_blocks
    )
    responses = group_evenly(
        blocks.applyInArrow(build_requests, message_schema), "receiver", n_blocks
    ).applyInArrow(build_responses, message_schema)
    return blocks.cogroup(group_evenly(responses, "receiver", n_blocks)).applyInArrow(
        process_block, schema
    )


def _bucket_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id."""
    return ((keys >> 32) * n_buckets >> 32 << 32) | (keys & 0xFFFFFFFF)


def _aggregate_keys(found: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct keys with their counts and first occurrences, plus each input row's index into them."""
    order = np.argsort(found["key"])
    found = _take(found, order)
    starts = run_starts(found["key"])
    group_ids = segment_ids(np.diff(starts, append=len(order)))
    key_stats = {
        "key": found["key"][starts],
        "n": np.bincount(group_ids, found["n"]).astype(np.int64),
    }
    if "doc_id" in found:
        key_stats["doc_id"] = _min_per_group(found["doc_id"], group_ids, len(starts))
        first_doc_rows = np.flatnonzero(
            found["doc_id"] == key_stats["doc_id"][group_ids]
        )
        key_stats["position"] = _min_per_group(
            found["position"][first_doc_rows], group_ids[first_doc_rows], len(starts)
        )
        first_doc_counts = np.bincount(group_ids[first_doc_rows])
        key_stats["n"] -= first_doc_counts - 1
        key_stats["again"] = first_doc_counts > 1
        if "again" in found:
            key_stats["again"][
                group_ids[first_doc_rows[found["again"][first_doc_rows]]]
            ] = True
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = group_ids
    return key_stats, inverse_indices


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: values[rows] for name, values in columns.items()}


def _pack_messages(
    columns: Columns,
    receivers: np.ndarray,
    sender: pa.Scalar,
    dtypes: Mapping[str, type],
) -> pa.Table:
    """Serialise ``columns`` into one message per run of consecutive rows with the same receiver."""
    starts = run_starts(receivers)
    bounds = np.append(starts, len(receivers))
    packed = {
        name: to_binary(columns[name].astype(dtype, copy=False), bounds)
        for name, dtype in dtypes.items()
    }
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": pa.repeat(sender, len(starts)),
            **packed,
        }
    )


def _unpack_messages(
    messages: pa.Table, dtypes: Mapping[str, type]
) -> tuple[Columns, np.ndarray]:
    """Deserialise ``messages`` and return their entries as columns, along with the sender of each entry."""
    unpacked = {
        name: from_binary(messages[name], dtype) for name, dtype in dtypes.items()
    }
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(unpacked["key"][1]))
    return {name: values for name, (values, _) in unpacked.items()}, senders
