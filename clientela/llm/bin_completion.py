"""Bin packing by bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

Items of equal length are interchangeable, so the input is a histogram: ``counts[n]`` items have length ``n``,
and the bin capacity is ``len(counts) - 1``. Sets of lengths and subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough residual capacity."""
    capacity = len(counts) - 1
    residuals = []
    bins_by_residual = defaultdict(list)
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        if (index := bisect_left(residuals, length)) == len(residuals):
            residual, items = capacity, []
        else:
            residual, items = residuals[index], bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        items.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(items)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute a lower bound on the bin count from the total length plus the unavoidable waste next to long items."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    half = (capacity + 1) // 2
    waste = (lengths[:half] * (counts[::-1][:half] - counts[:half])).cumsum().max()
    return -(-int(lengths @ counts + waste) // capacity)


class BinCompletion:
    """Depth-first branch-and-bound search over the undominated completions of the longest remaining item's bin.

    The best-fit packing is the initial incumbent. A branch is pruned when its bin count plus the lower bound for
    the remaining items cannot beat the incumbent. After ``max_steps`` the search stops and best fit completes the
    current branch, so the result is never worse than best fit, and is optimal if the step limit was not reached.
    """

    def __init__(self, counts: np.ndarray, max_steps: int):
        self._counts = counts.copy()
        self._steps_left = max_steps

    def solve(self) -> list[Bin]:
        incumbent = best_fit_decreasing(self._counts)
        lower_bound = bin_count_lower_bound(self._counts)
        packed_bins: list[Bin] = []
        stack = [self._fillings()]
        while stack and len(incumbent) > lower_bound and self._steps_left > 0:
            if len(packed_bins) == len(stack):
                self._add(packed_bins.pop(), 1)
            if (completion := next(stack[-1], None)) is None:
                stack.pop()
                continue
            packed_bins.append(completion)
            self._add(completion, -1)
            min_remaining_bins = bin_count_lower_bound(self._counts)
            if len(packed_bins) + min_remaining_bins >= len(incumbent):
                continue
            if min_remaining_bins:
                stack.append(self._fillings(completion))
            else:
                incumbent = packed_bins.copy()
        return min(incumbent, packed_bins + best_fit_decreasing(self._counts), key=len)

    def _add(self, lengths: Bin, delta: int) -> None:
        for length in lengths:
            self._counts[length] += delta

    def _fillings(self, previous: Bin = ()) -> Iterator[Bin]:
        """Yield ``previous`` if still feasible, then the undominated bins with the longest item, fullest first."""
        if previous and all(
            self._counts[length] >= previous.count(length) for length in set(previous)
        ):
            self._steps_left -= 1
            yield previous
        longest = int(np.flatnonzero(self._counts)[-1])
        residual = len(self._counts) - 1 - longest
        available = self._counts[: residual + 1] - (np.arange(residual + 1) == longest)
        lengths = np.flatnonzero(available).tolist()
        sums, capacity_mask = [1], (2 << residual) - 1
        for length in lengths:
            sums.append(
                _extend_subset_sums(
                    sums[-1], length, min(int(available[length]), residual // length)
                )
                & capacity_mask
            )
        reachable_totals = sums[-1]
        while reachable_totals:
            total = reachable_totals.bit_length() - 1
            reachable_totals ^= 1 << total
            for subset in self._subsets(total, len(lengths), lengths, available, sums):
                if (longest, *subset) != previous and not _is_dominated(
                    subset, residual - total, available
                ):
                    yield longest, *subset

    def _subsets(
        self,
        total: int,
        stop: int,
        lengths: list[int],
        available: np.ndarray,
        sums: list[int],
    ) -> Iterator[Bin]:
        """Yield the multisets of ``lengths[:stop]`` that sum to ``total``, longest items first.

        ``sums[i]`` is the bitset of subset sums reachable from ``lengths[:i]``.
        """
        self._steps_left -= 1
        if not total:
            yield ()
        for index in reversed(range(min(stop, bisect_left(lengths, total + 1)))):
            if self._steps_left <= 0 or not sums[index + 1] >> total & 1:
                return
            length = lengths[index]
            for copies in range(min(int(available[length]), total // length), 0, -1):
                if sums[index] >> (remainder := total - copies * length) & 1:
                    for shorter_items in self._subsets(
                        remainder, index, lengths, available, sums
                    ):
                        yield (length,) * copies + shorter_items


def _extend_subset_sums(sums: int, length: int, copies: int) -> int:
    """Extend a subset-sum bitset with up to ``copies`` items of the given length."""
    batch_size = 1
    while copies > 0:
        sums |= sums << length * min(batch_size, copies)
        copies = copies - batch_size
        batch_size = 2 * batch_size
    return sums


def _is_dominated(subset: Bin, slack: int, available: np.ndarray) -> bool:
    """Check whether an unused item can be added, replace a shorter item, or replace several no longer in total."""
    unused_prefix_counts = np.concatenate(
        [
            [0],
            np.cumsum(
                available - np.bincount(np.array(subset, int), minlength=len(available))
            ),
        ]
    )
    item_lengths, multi_item_sums = set(), set()
    for length in subset:
        multi_item_sums |= {total + length for total in item_lengths | multi_item_sums}
        item_lengths.add(length)
    swap_ranges = [(total + 1, total + slack) for total in item_lengths | {0}] + [
        (total, total + slack) for total in multi_item_sums
    ]
    return any(
        unused_prefix_counts[max_length + 1] > unused_prefix_counts[min_length]
        for min_length, max_length in swap_ranges
    )
