"""Match passages against all earlier windows with the same signature, without enumerating every pair.

Candidates come from an inverted index of shingles, and a comparison is pruned only if it cannot add a word to the
result. A similar passage must contain one of the passage's few rarest shingles (prefix filtering). After the first
match, a candidate only matters if it has a shingle outside the span matched so far. Candidates that share only a
frequent line are therefore rarely compared.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clientela.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_starts,
)

# These only limit memory usage: shingles per batch, and candidates probed per shingle in one step.
_SHINGLE_BATCH_SIZE = 1 << 17
_MAX_STEP_SIZE = 64


class CandidateWindows(NamedTuple):
    """Windows sorted by ``tile`` and ``doc_id``. Window ``i`` has the shingles ``tokens[bounds[i]:bounds[i + 1]]``.

    ``anchor`` indexes into ``tokens``. ``sizes`` is the distinct shingle count of the passage at each token position.
    """

    tile: np.ndarray
    doc_id: np.ndarray
    anchor: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray


class _InvertedIndex(NamedTuple):
    """Shingle ``i``'s postings from earlier documents in its tile are ``windows[begin[i]:begin[i] + count[i]]``."""

    windows: np.ndarray
    begin: np.ndarray
    count: np.ndarray


class PassageSearch:
    """Near-duplicate passage search.

    Passages are identified by start offset. ``first`` and ``last`` bound the matched span; ``last`` is -1 if unmatched.
    """

    def __init__(self, candidates: CandidateWindows, width: int, threshold: float):
        self.holders = candidates
        self.width = width
        self.threshold = threshold
        self.window = segment_ids(np.diff(candidates.bounds))
        self.passages = concat_ranges(
            candidates.bounds[:-1], np.diff(candidates.bounds) - width + 1
        )
        self.first, self.last = np.full_like(
            self.window, len(self.window)
        ), np.full_like(self.window, -1)
        self._keys = (
            _start_of_run(candidates.tile)[self.window] << 32 | candidates.tokens
        )
        self._order = np.argsort(self._keys, kind="stable")
        duplicates = np.flatnonzero(np.diff(self._keys[self._order]) == 0)
        earlier = self._order[duplicates]
        later = self._order[duplicates + 1]
        self._previous, self._next = np.full_like(self.window, -1), np.full_like(
            self.window, len(self.window)
        )
        self._previous[later], self._next[earlier] = earlier, later

    def note(self, passages: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Extend the matched spans of ``passages`` to cover ``first`` through ``last``."""
        np.minimum.at(self.first, passages, first)
        np.maximum.at(self.last, passages, last)

    def stretches(self) -> np.ndarray:
        """Return the newly matched spans as three rows: first shingle, last shingle and source window."""
        spans = [np.empty((3, 0), np.int64)]
        batch_size = max(_SHINGLE_BATCH_SIZE // self.width, 1)
        for index, min_size in self._indexes():
            cum_hits = lengths_to_bounds(index.count > 0)
            passages = self.passages[
                self.last[self.passages] - self.first[self.passages] < self.width - 1
            ]
            passages = passages[
                cum_hits[passages + self.width] - cum_hits[passages]
                >= self._need(passages, min_size)
            ]
            for start in range(0, len(passages), batch_size):
                batch = passages[start : start + batch_size]
                matches = [
                    *self._find_one(index, batch, min_size),
                    *self._extend(index, batch),
                ]
                spans.append(self._merged(np.hstack([spans[0], *matches])))
        return self._merged(np.hstack(spans))

    def _indexes(self) -> Iterator[tuple[_InvertedIndex, int]]:
        """Yield inverted indexes that together cover all windows, each with its minimum passage size.

        Passages with duplicate shingles reach the threshold with less overlap, so their windows are indexed separately.
        """
        tile, doc_id, _, bounds, _, sizes = self.holders
        order = self._order
        keys = self._keys[self._order]
        windows = self.window[self._order]
        first_in_window = self._previous[order] < bounds[windows]
        begin = np.empty_like(order)
        end = np.empty_like(order)
        begin[order], end[order] = _start_of_run(keys), _start_of_run(
            keys, doc_id[windows]
        )
        has_duplicates = np.zeros(len(tile), bool)
        has_duplicates[
            self.window[self.passages[sizes[self.passages] < self.width]]
        ] = True
        for mask, min_size in (~has_duplicates[windows], self.width), (
            has_duplicates[windows],
            1,
        ):
            mask &= first_in_window
            offsets = lengths_to_bounds(mask)
            yield _InvertedIndex(
                windows[mask], offsets[begin], offsets[end] - offsets[begin]
            ), min_size

    def _need(self, passages: np.ndarray, min_size: int) -> np.ndarray:
        """Return the minimum shingle overlap each passage needs to match one of at least ``min_size`` shingles."""
        size = self.holders.sizes[passages]
        overlap = self.threshold * np.maximum(
            size, (size + min_size) / (1 + self.threshold)
        )
        return np.ceil(overlap - 1e-9).astype(np.int64)

    def _find_one(
        self, index: _InvertedIndex, passages: np.ndarray, min_size: int
    ) -> Iterator[np.ndarray]:
        """Find a first match for unmatched passages by probing their rarest shingles, one more than a match may lack."""
        passages = passages[self.last[passages] < 0]
        offsets = np.arange(self.width)
        shingles = passages[:, None] + offsets
        distinct = self._previous[shingles] < passages[:, None]
        by_rarity = np.argsort(
            np.where(distinct, index.count[shingles], len(self.window)), kind="stable"
        )
        max_missing = self.holders.sizes[passages] - self._need(passages, min_size)
        row, rank = np.nonzero(offsets <= max_missing[:, None])
        return self._probe(
            index,
            passages[row],
            passages[row] + by_rarity[row, rank],
            one_is_enough=True,
        )

    def _extend(
        self, index: _InvertedIndex, passages: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Extend existing matches by probing the unmatched shingles at either end of each passage."""
        passages = passages[self.last[passages] >= 0]
        shingles = concat_ranges(passages, np.full_like(passages, self.width))
        passages = np.repeat(passages, self.width)
        outermost = (self._previous[shingles] < passages) | (
            self._next[shingles] >= passages + self.width
        )
        return self._probe(
            index, passages[outermost], shingles[outermost], one_is_enough=False
        )

    def _probe(
        self,
        index: _InvertedIndex,
        passages: np.ndarray,
        shingles: np.ndarray,
        one_is_enough: bool,
    ) -> Iterator[np.ndarray]:
        """Scan each shingle's postings in id order until they are exhausted or can no longer extend the match."""
        n_probed = 0
        n_windows = len(self.holders.tile)
        batch_size = max(_SHINGLE_BATCH_SIZE // self.width, 1)
        while True:
            first = self.first[passages]
            last = self.last[passages]
            is_active = (
                last < 0 if one_is_enough else (shingles < first) | (shingles > last)
            )
            is_active &= index.count[shingles] > n_probed
            passages = passages[is_active]
            shingles = shingles[is_active]
            if not len(passages):
                return
            step = min(n_probed + 1, _MAX_STEP_SIZE)
            counts = np.minimum(index.count[shingles] - n_probed, step)
            sources = index.windows[
                concat_ranges(index.begin[shingles] + n_probed, counts)
            ]
            pairs = np.sort(np.repeat(passages, counts) * n_windows + sources)
            pairs = pairs[run_starts(pairs)]
            batches = np.split(pairs, range(batch_size, len(pairs), batch_size))
            new_matches = np.hstack(
                [self._gains(*np.divmod(batch, n_windows)) for batch in batches]
            )
            self.note(*new_matches[:3])
            yield new_matches[1:]
            n_probed += step

    def _gains(self, passages: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Compare each passage with the passage at the same offset from the anchor in its source window.

        Returns four rows (passage, first and last matched shingle, source window) for the pairs that meet the Jaccard
        similarity threshold and extend the matched span.
        """
        _, _, anchor, bounds, tokens, sizes = self.holders
        aligned = passages - anchor[self.window[passages]] + anchor[sources]
        in_bounds = (aligned >= bounds[sources]) & (
            aligned + self.width <= bounds[sources + 1]
        )
        passages = passages[in_bounds]
        aligned = aligned[in_bounds]
        shingles = np.lib.stride_tricks.sliding_window_view(tokens, self.width)
        combined = np.sort(np.hstack([shingles[passages], shingles[aligned]]))
        union_size = 1 + (combined[:, 1:] != combined[:, :-1]).sum(1)
        is_similar = (
            sizes[passages] + sizes[aligned] - union_size
        ) / union_size >= self.threshold
        passages = passages[is_similar]
        aligned = aligned[is_similar]
        pair_prefix = np.arange(len(passages))[:, None] << 32
        query_keys = pair_prefix | shingles[passages]
        source_keys = (pair_prefix | np.sort(shingles[aligned])).ravel()
        matched = (
            source_keys[
                np.minimum(
                    np.searchsorted(source_keys, query_keys), len(source_keys) - 1
                )
            ]
            == query_keys
        )
        first = passages + matched.argmax(1)
        last = passages + self.width - 1 - matched[:, ::-1].argmax(1)
        extends_span = (first < self.first[passages]) | (last > self.last[passages])
        return np.stack([passages, first, last, self.window[aligned]])[:, extends_span]

    def _merged(self, spans: np.ndarray) -> np.ndarray:
        """Merge overlapping ``spans`` that have the same source window."""
        first, last, source = spans[:, np.lexsort(spans[[0, 2]])]
        source_offset = source * len(self.window)
        prev_max_end = np.maximum.accumulate(np.append(-1, last + source_offset))[:-1]
        starts = np.flatnonzero(first + source_offset > prev_max_end)
        return np.stack(
            [first[starts], np.maximum.reduceat(last, starts), source[starts]]
        )


def _start_of_run(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive equal rows."""
    starts = run_starts(*columns)
    return np.repeat(starts, np.diff(starts, append=len(columns[0])))
