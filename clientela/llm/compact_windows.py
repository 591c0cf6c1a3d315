"""Compute MinHash signatures for all passages of a text without hashing each passage separately.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. All passages that lie
within the subtree and contain the node have it as their MinHash, and form one compact window. See Peng, Wang and
Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from clientela.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
)

# Maximum passage start positions per tree. Bounds the tree depth, even when a text repeats a single word.
STARTS_PER_TREE = 256


class Windows(NamedTuple):
    """Compact windows: passages starting in ``[first, last]`` share ``signature`` and contain the token at ``anchor``."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    signature: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(column[indices] for column in self))


def build_compact_windows(
    tokens: np.ndarray, bounds: np.ndarray, width: int, seed: int
) -> Windows:
    """Return the compact windows, in text order, of all passages of ``width`` tokens for one hash function.

    Text ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``. All trees are split together, breadth-first,
    until no subtree is wide enough to hold a passage. Ties go to the leftmost token.
    """
    multiplier = mix64(np.array([seed + 1], np.uint64)) | 1
    packed_keys = np.append(
        tokens * multiplier >> 32 << 32 | np.arange(len(tokens), dtype=np.uint64),
        np.uint64(0),
    )
    n_trees = -(-np.maximum(np.diff(bounds) - width + 1, 0) // STARTS_PER_TREE)
    text_idx = segment_ids(n_trees)
    start = bounds[text_idx] + STARTS_PER_TREE * concat_ranges(
        np.zeros_like(n_trees), n_trees
    )
    end = np.minimum(start + STARTS_PER_TREE + width - 1, bounds[text_idx + 1])
    n_dropped = np.zeros_like(start)
    levels = [np.empty((3, 0), np.int64)]
    while len(start):
        if 8 * (end - start).sum() < len(packed_keys):
            # Drop the tokens of finished trees so that a few deep trees do not rescan them at every level.
            packed_keys = packed_keys[
                np.append(concat_ranges(start - n_dropped, end - start), 0)
            ]
            n_dropped = start - lengths_to_bounds(end - start)[:-1]
        min_keys = np.minimum.reduceat(
            packed_keys, _interleave(start - n_dropped, end - n_dropped)
        )[::2]
        node = (min_keys & 0xFFFFFFFF).view(np.int64)
        levels.append(
            np.stack(
                [
                    np.maximum(start, node - width + 1),
                    np.minimum(node, end - width),
                    node,
                ]
            )
        )
        start = _interleave(start, node + 1)
        end = _interleave(node, end)
        active_idx = np.flatnonzero(end - start >= width)
        start = start[active_idx]
        end = end[active_idx]
        n_dropped = n_dropped[active_idx >> 1]
    first, last, node = np.concatenate(levels, axis=1)
    return Windows(first, last, node, tokens[node] * multiplier).take(
        np.argsort(first, kind="stable")
    )


def intersect_windows(windows_per_hash: Sequence[Windows]) -> Windows:
    """Interval-join the windows of several hash functions into ranges of passages that share all MinHash values."""
    first = np.sort(np.concatenate([windows.first for windows in windows_per_hash]))
    first = first[run_starts(first)]
    aligned = [
        windows.take(np.searchsorted(windows.first, first, "right") - 1)
        for windows in windows_per_hash
    ]
    signature = np.zeros(len(first), np.uint64)
    for hash_windows in aligned:
        signature = mix64(signature * GOLDEN_GAMMA + hash_windows.signature)
    last = np.minimum.reduce([hash_windows.last for hash_windows in aligned])
    anchor = aligned[0].anchor
    # Merge adjacent ranges that were split at a tree boundary.
    starts = run_starts(signature, anchor)
    return Windows(
        first[starts],
        np.maximum.reduceat(last, starts),
        anchor[starts],
        signature[starts],
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
