"""Vectorized tokenization of texts into 64-bit word and shingle hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clientela.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    mix64,
    segment_ids,
    concat_ranges,
    true_runs,
)

SPACE = ord(" ")

# Byte translation table that lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    ``data`` holds the normalized bytes of all texts, each prefixed with a space.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = NORMALIZATION_TABLE,
    ) -> Self:
        """Tokenize ``texts``, splitting on bytes that ``translation_table`` maps to spaces. Nulls yield no words."""
        raw_bytes, offsets = from_binary(prepend_space(texts), np.uint8)
        data = raw_bytes.tobytes().translate(translation_table) + b" " * 8
        starts, ends = true_runs(np.frombuffer(data, np.uint8) != SPACE)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def read(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Read ``n_bytes`` (capped at eight) from each offset in ``data`` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.read(self.starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        idx = np.repeat(long_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail = (
            self.read(self.starts[idx] + offsets, lengths[idx] - offsets)
            - offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(mix64(tail), lengths_to_bounds(n_tail_chunks)[:-1])
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in order, and each text's bounds in that array.

        A text with fewer words yields one shingle containing all of them. A text without words yields none.
        """
        counts = self.counts
        padded_hashes = np.zeros(
            len(self.starts) + (len(counts) + 1) * (size - 1), np.uint64
        )
        padded_hashes[
            np.arange(len(self.starts)) + segment_ids(counts) * (size - 1)
        ] = self.hashes()
        rolling_hashes = np.zeros(len(padded_hashes) - size + 1, np.uint64)
        for shift in range(size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        n_shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
        text_starts = self.bounds[:-1] + np.arange(len(counts)) * (size - 1)
        return mix64(
            rolling_hashes[concat_ranges(text_starts, n_shingles)]
        ), lengths_to_bounds(n_shingles)


def prepend_space(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Cast each text to binary and prefix it with a space. Nulls are treated as empty strings."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    return pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(b""), space
    )
