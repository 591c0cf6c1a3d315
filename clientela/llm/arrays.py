"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals covering each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as binary, which Spark transfers much faster than numeric arrays."""
    buffers = [
        None,
        pa.py_buffer(bounds * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`to_binary` output or string bytes into values and bounds. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, dtype), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of ``column`` plus one row, to limit memory usage."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // max_bytes), len(byte_offsets)]
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and memory retained by Arrow's pool is unavailable to NumPy in the next task.
    pa.default_memory_pool().release_unused()
