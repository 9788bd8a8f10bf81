"""NumPy spatial indexing used by each task of a nearest-neighbour search on its own partition.

Points are the rows of a 2-D array, and all distances are squared Euclidean distances.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 256
_SCORES_PER_BATCH = 120_000
_PAIRS_PER_BATCH = 1_000_000
_ROUNDING_TOLERANCE = 64 * np.finfo(np.float64).eps
# Approximate size of a cluster of points sharing one candidate list, and the number of extra candidates beyond k.
_BUNDLE_POINTS, _SPARE_TARGETS = 32, 19
# Relative and absolute safety margins for accepting a candidate list, large enough to cover rounding and underflow.
_SLACK, _TINY = 1e-9, 1e-150


@dataclass(frozen=True)
class KDTree:
    """A k-d tree, stored in heap order, that partitions space into cells with roughly equal point counts."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KDTree:
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.full(2**depth, np.inf)
        subsets = {1: points}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            if len(subset):
                sorted_coords = np.sort(subset, axis=0)
                # Use the interdecile range so that outliers don't determine the split axis.
                spread = (
                    sorted_coords[-1 - len(subset) // 10]
                    - sorted_coords[len(subset) // 10]
                )
                axes[node] = (
                    spread if spread.any() else sorted_coords[-1] - sorted_coords[0]
                ).argmax()
                axis_coords = sorted_coords[:, axes[node]]
                thresholds[node] = min(
                    axis_coords[len(subset) // 2],
                    np.nextafter(axis_coords[-1], -np.inf),
                )
            is_above = subset[:, axes[node]] > thresholds[node]
            subsets[2 * node], subsets[2 * node + 1] = (
                subset[~is_above],
                subset[is_above],
            )
        return cls(axes, thresholds)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.values[nodes])
        return nodes - len(self.axes)


class BoundingBoxes:
    """The bounding boxes of a tree's cells. An empty cell has low +inf and high -inf."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._levels = [(low, high)]
        while len(low) > 1:
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            self._levels.insert(0, (low, high))

    def within(
        self, points: np.ndarray, max_distance: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (point index, cell, distance) for non-empty cells within each point's ``max_distance``."""
        max_distance = np.minimum(max_distance, np.finfo(np.float64).max)
        batch_size = max(1, _PAIRS_PER_BATCH >> (len(self._levels) - 1))
        for start in range(0, len(points), batch_size):
            rows = np.arange(start, min(start + batch_size, len(points)))
            cells = np.zeros_like(rows)
            for level, (low, high) in enumerate(self._levels):
                if level:
                    rows = rows.repeat(2)
                    cells = (2 * cells[:, None] + [0, 1]).ravel()
                coords = points[rows]
                distances = _squared_norm(
                    np.maximum(
                        np.maximum(low[cells] - coords, coords - high[cells]), 0.0
                    )
                )
                in_range = distances <= max_distance[rows]
                rows = rows[in_range]
                cells = cells[in_range]
                distances = distances[in_range]
            yield rows, cells, distances


class NeighbourIndex:
    """An exact k-NN index over targets that fit in one task's memory. Ties are broken by target index."""

    def __init__(self, targets: np.ndarray, groups: np.ndarray | None = None):
        self._targets, self._groups = targets, groups
        depth = (len(targets) // (2 * _LEAF_SIZE)).bit_length()
        self._cuts = KDTree.fit(targets, depth)
        self._members = dict(_group_indices_by_value(self._cuts.locate(targets)))
        low = np.full((2**depth, targets.shape[1]), np.inf)
        high = -low
        for leaf, target_idx in self._members.items():
            low[leaf], high[leaf] = targets[target_idx].min(axis=0), targets[
                target_idx
            ].max(axis=0)
        self._boxes = BoundingBoxes(low, high)

    def nearest(
        self,
        points: np.ndarray,
        k: int,
        groups: np.ndarray | None = None,
        max_distance=np.inf,
    ):
        """Return the indices and distances of each point's k nearest targets outside its group, nearest first.

        Targets beyond ``max_distance`` may be missed. Unfilled result slots have an infinite distance.
        Clusters of nearby points share one search for candidates. A point falls back to an individual
        search if those candidates aren't guaranteed to include its nearest targets.
        """
        n_candidates = k + _SPARE_TARGETS
        if (
            groups is not None
            or len(points) < 8 * _BUNDLE_POINTS
            or len(self._targets) <= n_candidates
        ):
            return self._search_leaves(points, k, groups, max_distance)
        indices = np.zeros((len(points), k), dtype=int)
        distances = np.full((len(points), k), np.inf)
        clusters = _group_nearby_points(points)
        fallback = np.ones(len(points), dtype=bool)
        centres = np.sort(points[clusters], axis=1)[:, clusters.shape[1] // 2]
        candidates, radii = self._search_leaves(centres, n_candidates, None, np.inf)
        batch_size = max(1, _SCORES_PER_BATCH // (clusters.shape[1] * n_candidates))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(clusters), batch_size)
        ):
            rows = clusters[batch]
            coords = points[clusters[batch]]
            indices[rows], distances[rows] = self._search_shortlists(
                coords, candidates[batch], k
            )
            # By the triangle inequality, the result is exact if the point's k-NN ball is inside the candidate radius.
            required_radius = np.sqrt(distances[rows, -1]) + np.sqrt(
                _squared_norm(coords - centres[batch, None])
            )
            fallback[rows] = ~(
                required_radius * (1 + _SLACK) + _TINY < np.sqrt(radii[batch, -1:])
            )
        max_distance = np.broadcast_to(max_distance, fallback.shape)[fallback]
        indices[fallback], distances[fallback] = self._search_leaves(
            points[fallback], k, None, max_distance
        )
        return indices, distances

    def _search_shortlists(
        self, cluster_points: np.ndarray, candidates: np.ndarray, k: int
    ):
        """Return each point's k nearest targets among its cluster's candidates."""
        sorted_candidates = np.sort(candidates, axis=1)[:, None]
        scores = np.zeros((*cluster_points.shape[:2], candidates.shape[1]))
        for axis, axis_coords in enumerate(self._targets.T):
            deltas = cluster_points[:, :, axis, None] - axis_coords[sorted_candidates]
            scores += np.square(deltas, out=deltas)
        scores, n_points = (
            scores.reshape(-1, candidates.shape[1]),
            cluster_points.shape[1],
        )
        indices, distances = (
            array.reshape(-1, n_points, k) for array in _pop_k_smallest(scores, k)
        )
        return np.take_along_axis(sorted_candidates, indices, axis=2), distances

    def _search_leaves(
        self, points: np.ndarray, k: int, groups: np.ndarray | None, max_distance
    ):
        """Search each point's own leaf, then any other leaves that may contain closer targets."""
        indices = np.zeros((len(points), k), dtype=int)
        distances = np.full((len(points), k), np.inf)

        def update_top_k(rows, leaves):
            for leaf, positions in _group_indices_by_value(leaves):
                if leaf in self._members:
                    idx = rows[positions]
                    leaf_result = self._search_leaf(
                        leaf, points[idx], None if groups is None else groups[idx], k
                    )
                    merged = np.hstack([indices[idx], leaf_result[0]]), np.hstack(
                        [distances[idx], leaf_result[1]]
                    )
                    top_k = np.lexsort(merged)[:, :k]
                    indices[idx], distances[idx] = (
                        np.take_along_axis(array, top_k, axis=1) for array in merged
                    )

        own_leaves = self._cuts.locate(points)
        update_top_k(np.arange(len(points)), own_leaves)
        for rows, leaves, _ in self._boxes.within(
            points, np.minimum(distances[:, -1], max_distance)
        ):
            is_other_leaf = leaves != own_leaves[rows]
            update_top_k(rows[is_other_leaf], leaves[is_other_leaf])
        return indices, distances

    def _search_leaf(
        self, leaf: int, points: np.ndarray, groups: np.ndarray | None, k: int
    ):
        """Rank a leaf's targets by a matrix product, re-ranking by exact distance where rounding could matter."""
        target_idx = self._members[leaf]
        targets = self._targets[target_idx]
        weights = np.vstack([-2 * targets.T, _squared_norm(targets)])
        augmented = np.column_stack([points, np.ones(len(points))])

        def select_smallest(rows, score_fn):
            indices = np.empty((len(rows), k + 1), dtype=int)
            values = np.empty((len(rows), k + 1))
            batch_size = max(1, _SCORES_PER_BATCH // len(target_idx))
            for start in range(0, len(rows), batch_size):
                batch = slice(start, start + batch_size)
                scores = score_fn(rows[batch])
                if groups is not None:
                    np.putmask(
                        scores,
                        groups[rows[batch], None] == self._groups[target_idx],
                        np.inf,
                    )
                indices[batch], values[batch] = _pop_k_smallest(scores, k + 1)
            return indices, values

        indices, values = select_smallest(
            np.arange(len(points)), lambda rows: augmented[rows] @ weights
        )
        tolerance = _ROUNDING_TOLERANCE * (
            8 * _squared_norm(points) + np.abs(values[:, k - 1])
        )
        ties = np.flatnonzero(
            np.isfinite(values[:, k]) & (values[:, k] <= values[:, k - 1] + tolerance)
        )
        indices[ties], values[ties] = select_smallest(
            ties, lambda rows: _squared_norm(points[rows, None] - targets)
        )
        exact_distances = _squared_norm(points[:, None] - targets[indices[:, :k]])
        return target_idx[indices[:, :k]], np.where(
            np.isfinite(values[:, :k]), exact_distances, np.inf
        )


def _group_nearby_points(points: np.ndarray) -> np.ndarray:
    """Cluster nearby points by repeatedly bisecting along the widest axis.

    Returns one row of point indices per cluster. A few points repeat to pad the clusters to equal size.
    """
    depth = (len(points) // _BUNDLE_POINTS).bit_length() - 1
    cluster_size = -(-len(points) >> depth)
    clusters = (np.arange(cluster_size << depth) % len(points))[None]
    for _ in range(depth):
        sample = np.sort(points[clusters[:, :: clusters.shape[1] // 12]], axis=1)
        axis_coords = points[
            clusters, (sample[:, -2] - sample[:, 1]).argmax(axis=1)[:, None]
        ]
        split_order = axis_coords.argpartition(clusters.shape[1] // 2, axis=1)
        clusters = np.take_along_axis(clusters, split_order, axis=1).reshape(
            2 * len(clusters), -1
        )
    return clusters


def _pop_k_smallest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's k smallest scores, breaking ties by index. Mutates ``scores``."""
    indices = np.empty((len(scores), k), dtype=int)
    values = np.empty((len(scores), k))
    rows = np.arange(len(scores))
    for rank in range(k):
        min_idx = indices[:, rank] = scores.argmin(axis=1)
        values[:, rank] = scores[rows, min_idx]
        scores[rows, min_idx] = np.inf
    return indices, values


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return sum(np.square(vectors[..., axis]) for axis in range(vectors.shape[-1]))


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))
