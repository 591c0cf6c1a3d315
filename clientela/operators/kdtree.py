"""Vectorized k-d tree for the task-local part of the nearest-neighbour search."""

from collections import deque

import numpy as np

LEAF_SIZE = 256


class KdTree:
    """A k-d tree whose numbered leaf cells each hold between one and ``leaf_size`` distinct ``points``.

    Each node is split at the mean of its highest-variance axis. Unlike the median, the mean separates the
    points even when most of them share a value.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        unbounded = np.full(points.shape[1], np.inf)
        nodes = []
        queue = deque([(points, -unbounded, unbounded)])
        while queue:
            node_points, low, high = queue.popleft()
            axis = node_points.var(axis=0).argmax()
            split = node_points[:, axis].mean()
            is_right = node_points[:, axis] >= split
            is_leaf = (
                len(node_points) <= leaf_size or is_right.all() or not is_right.any()
            )
            nodes.append(
                (
                    0 if is_leaf else len(nodes) + len(queue) + 1,
                    axis,
                    low[axis],
                    split,
                    high[axis],
                )
            )
            if not is_leaf:
                axis_mask = np.arange(len(low)) == axis
                queue.append(
                    (node_points[~is_right], low, np.where(axis_mask, split, high))
                )
                queue.append(
                    (node_points[is_right], np.where(axis_mask, split, low), high)
                )
        self._lower_half, self._axis, self._low, self._cut, self._high = map(
            np.array, zip(*nodes)
        )

    def cuts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's left child (0 for a leaf), split axis and split value. The right child is left + 1."""
        return self._lower_half, self._axis, self._cut

    def depth(self) -> int:
        """Return the maximum number of splits from the root to a leaf."""
        depths = np.zeros_like(self._lower_half)
        for node in np.flatnonzero(self._lower_half):
            depths[self._lower_half[node] + np.arange(2)] = depths[node] + 1
        return int(depths.max())

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        while (left_child := self._lower_half[node]).any():
            is_right = points[point_idx, self._axis[node]] >= self._cut[node]
            node = np.where(left_child, left_child + is_right, node)
        return node

    def others_in_reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for cells closer than each point's ``radius``, excluding its own cell."""
        active_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        budget = radius**2
        point_idx, cells = [], []
        while len(active_idx):
            is_leaf = self._lower_half[node] == 0
            point_idx.append(active_idx[is_leaf])
            cells.append(node[is_leaf])
            active_idx = active_idx[~is_leaf]
            node = node[~is_leaf]
            budget = budget[~is_leaf]

            # ``budget`` is the squared radius minus the squared distance to the node's bounding box.
            value = points[active_idx, self._axis[node]]
            split = self._cut[node]
            left_child = self._lower_half[node]
            far_budget = (
                budget
                + (value - value.clip(self._low[node], self._high[node])) ** 2
                - (value - split) ** 2
            )
            crosses_split = far_budget > 0
            active_idx = np.concatenate([active_idx, active_idx[crosses_split]])
            node = np.concatenate(
                [
                    left_child + (value >= split),
                    (left_child + (value < split))[crosses_split],
                ]
            )
            budget = np.concatenate([budget, far_budget[crosses_split]])
        point_idx = np.concatenate(point_idx)
        cells = np.concatenate(cells)
        is_other_cell = cells != self.homes(points)[point_idx]
        return point_idx[is_other_cell], cells[is_other_cell]


class TargetIndex:
    """In-memory nearest-neighbour index over distinct target points and their ids. Must fit in one task."""

    def __init__(self, ids: np.ndarray, targets: np.ndarray):
        self._ids, self._targets = ids, targets
        self._tree = KdTree(targets, LEAF_SIZE)
        self._members = _group_by_cell(
            np.arange(len(targets)), self._tree.homes(targets)
        )

    def nearest(
        self, queries: np.ndarray, upper_bound: np.ndarray, approx_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a target id and distance per query, at most ``approx_factor`` times the nearest distance.

        If ``upper_bound`` already meets that guarantee, it may be returned unchanged with an arbitrary id.
        """
        match_idx = np.zeros(len(queries), dtype=np.int64)
        distance = upper_bound.copy()

        def search_cells(query_indexes: np.ndarray, cells: np.ndarray) -> None:
            for cell, query_idx in _group_by_cell(query_indexes, cells).items():
                target_idx = self._members[cell]
                cell_queries = queries[query_idx]
                cell_targets = self._targets[target_idx]
                scores = cell_queries @ cell_targets.T
                scores -= (cell_targets**2).sum(axis=1) / 2
                best = scores.argmax(axis=1)
                new_dist = np.linalg.norm(cell_queries - cell_targets[best], axis=1)
                closer = new_dist < distance[query_idx]
                match_idx[query_idx[closer]], distance[query_idx[closer]] = (
                    target_idx[best[closer]],
                    new_dist[closer],
                )

        # Project outside queries onto the targets' bounding box and shrink their search radius accordingly.
        projected = queries.clip(self._targets.min(axis=0), self._targets.max(axis=0))
        search_cells(np.arange(len(queries)), self._tree.homes(projected))
        squared_radius = (distance / approx_factor) ** 2 - (
            (queries - projected) ** 2
        ).sum(axis=1)
        search_cells(
            *self._tree.others_in_reach(projected, np.sqrt(squared_radius.clip(min=0)))
        )
        return self._ids[match_idx], distance


def _group_by_cell(indexes: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(indexes[order], starts[1:])))
