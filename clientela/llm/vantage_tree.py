"""A vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbour search."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from clientela.llm.arrays import run_starts

LEAF_POINTS = 128

# Relative tolerance on bounds, so that rounding error never prunes a point tied with the k-th nearest neighbour.
_ROUNDING_TOLERANCE = 1e-9
_COMPONENTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class VantageTree:
    """An array-backed vantage-point tree.

    Each subtree is a contiguous range of ``points``: the vantage point, the inner child, then the outer child.
    ``shells[start]`` holds the minimum and maximum distance from the vantage point at ``start`` to each child.
    Splitting by rank keeps the tree balanced even if all points are equal.
    """

    ids: np.ndarray
    points: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Self:
        order = np.argsort(ids)
        shells = np.zeros((len(ids), 2, 2))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start > LEAF_POINTS:
                # Pick the point farthest from the parent's vantage point, as boundary points give the best splits.
                order[[start, end - 1]] = order[[end - 1, start]]
                remaining = order[start + 1 : end]
                distances = _distances(points[remaining], points[order[start]])
                remaining[:] = remaining[np.argsort(distances, kind="stable")]
                distances.sort()
                children = _child_ranges(start, end)
                shells[start] = distances[np.array(children) - start - (1, 2)]
                stack += children
        return cls(ids[order], points[order], shells)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float
    ) -> "Nearest":
        """Find the ``k`` nearest neighbours of each query.

        A subtree is pruned if ``factor`` times its triangle-inequality bound exceeds the current k-th distance.
        """
        nearest = Nearest(query_ids, queries, k)
        initial_leaf = np.zeros(len(queries), np.int64)

        def descend(start: int, end: int, rows: np.ndarray) -> None:
            """Route each query to its most promising leaf to get an initial search radius."""
            if end - start <= LEAF_POINTS:
                initial_leaf[rows] = start
                nearest.offer(rows, self.ids[start:end], self.points[start:end])
            elif len(rows):
                closest_child = self._gaps(start, queries[rows]).argmin(axis=0)
                for child_index, child in enumerate(_child_ranges(start, end)):
                    descend(*child, rows[closest_child == child_index])

        def search_subtree(start: int, end: int, rows: np.ndarray) -> None:
            if end - start <= LEAF_POINTS:
                nearest.offer(
                    rows[initial_leaf[rows] != start],
                    self.ids[start:end],
                    self.points[start:end],
                )
            elif len(rows):
                nearest.offer(
                    rows, self.ids[start : start + 1], self.points[start : start + 1]
                )
                for child, lower_bounds in zip(
                    _child_ranges(start, end), self._gaps(start, queries[rows])
                ):
                    search_subtree(
                        *child,
                        rows[factor * lower_bounds <= nearest.distances[rows, -1]]
                    )

        for traverse in (descend, search_subtree):
            traverse(0, len(self.ids), np.arange(len(queries)))
        return nearest

    def _gaps(self, start: int, queries: np.ndarray) -> np.ndarray:
        """Return, per child and query, a lower bound on the distance to any point in that child."""
        distances = _distances(queries, self.points[start])
        min_dist, max_dist = self.shells[start].T[..., None]
        return np.maximum(
            min_dist - distances, distances - max_dist
        ) - _ROUNDING_TOLERANCE * (distances + max_dist)


class Nearest:
    """Each query's current ``k`` nearest neighbours, sorted by distance and id. Empty slots have infinite distance."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._squares = (queries**2).sum(1)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)
        self.n_compared = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the neighbours of the queries at ``rows`` with candidate ``points``.

        Candidates are prefiltered with a matrix product before exact distances are computed.
        """
        self.n_compared += len(rows) * len(ids)
        squared_norms = (self._squares[rows, None] + (points**2).sum(1)) * (
            1 - _ROUNDING_TOLERANCE
        )
        within_radius = (
            squared_norms - 2 * self._queries[rows] @ points.T
            <= self.distances[rows, -1:] ** 2
        )
        query_idx, point_idx = np.nonzero(
            within_radius & (self._query_ids[rows, None] != ids)
        )
        batch_size = max(1, _COMPONENTS_PER_BATCH // points.shape[1])
        for i in range(0, len(query_idx), batch_size):
            query_rows = rows[query_idx[i : i + batch_size]]
            point_rows = point_idx[i : i + batch_size]
            self._merge(
                query_rows,
                ids[point_rows],
                _distances(self._queries[query_rows], points[point_rows]),
            )

    def _merge(self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> None:
        changed, k = np.unique(rows), self.ids.shape[1]
        rows = np.append(rows, np.repeat(changed, k))
        ids = np.append(ids, self.ids[changed])
        distances = np.append(distances, self.distances[changed])
        order = np.lexsort((ids, distances, rows))
        top_k = order[run_starts(rows[order])[:, None] + np.arange(k)]
        self.ids[changed], self.distances[changed] = ids[top_k], distances[top_k]


def _child_ranges(start: int, end: int) -> list[tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return [(start + 1, middle), (middle, end)]


def _distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - other_points) ** 2).sum(axis=1))
