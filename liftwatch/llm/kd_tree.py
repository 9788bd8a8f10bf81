"""A per-shard k-d tree with batched best-first nearest neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

METRICS = ("inner_product", "euclidean")
# Number of queries searched together, sized so that the leaves scanned in one step stay in the CPU cache.
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class NearestNeighbours:
    """Distances and ids of each query's current top-k candidates, nearest first."""

    distances: np.ndarray
    ids: np.ndarray

    def offer(
        self, query_indices: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> None:
        k = self.ids.shape[1]
        may_improve = distances.min(axis=1) <= self.distances[query_indices, -1]
        query_indices = query_indices[may_improve]
        distances = np.hstack([self.distances[query_indices], distances[may_improve]])
        ids = np.hstack([self.ids[query_indices], ids[may_improve]])
        top_k = np.lexsort((ids, distances))[:, :k]
        self.distances[query_indices] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)


def max_value_for_dtype(dtype: np.dtype) -> float:
    return np.inf if dtype.kind == "f" else np.iinfo(dtype).max


class KdTree:
    """A complete binary tree in which node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    Each node splits its points at the median of their widest dimension and stores their tight bounding
    box. Distance is either squared Euclidean or the negated inner product, so smaller is better.

    To persist the tree, store its points in ``order``. Loading them with ``is_ordered`` recomputes only the
    bounding boxes. These are correct for any point order, so a subset of a stored tree is also a valid tree.
    """

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        metric: str,
        leaf_points: int,
        is_ordered: bool = False,
    ):
        self._by_product = metric == "inner_product"
        self.n_leaves = n_leaves = (
            1 << ((len(points) - 1) // max(leaf_points, 2)).bit_length()
        )
        self._first_leaf = n_leaves - 1
        self._low, self._high = np.empty(
            (2, 2 * n_leaves - 1, points.shape[1]), points.dtype
        )
        indices_by_node = [np.arange(len(points))]
        for node in range(2 * n_leaves - 1):
            node_points = points[indices_by_node[node]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                mid = len(node_points) // 2
                split_dim = np.argmax(self._high[node] - self._low[node])
                split_order = (
                    slice(None)
                    if is_ordered
                    else np.argpartition(node_points[:, split_dim], mid)
                )
                indices_by_node += np.split(indices_by_node[node][split_order], [mid])

        leaves = indices_by_node[self._first_leaf :]
        self.order = np.concatenate(leaves)
        sizes = np.array([len(leaf) for leaf in leaves])
        padded = np.stack([np.resize(leaf, sizes.max()) for leaf in leaves])
        self._points = points[padded]
        self._ids = ids[padded]
        self._is_padding = np.arange(sizes.max()) >= sizes[:, None]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf index by following the splits from the root."""
        nodes = np.zeros(len(points), np.int64)
        split_dims = np.argmax(self._high - self._low, axis=1)
        for _ in range(self._first_leaf.bit_length()):
            values = points[np.arange(len(points)), split_dims[nodes]]
            right = 2 * nodes + 2
            nodes = right - (values < self._low[right, split_dims[nodes]])
        return nodes - self._first_leaf

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        nearest: NearestNeighbours,
    ) -> int:
        """Update ``nearest`` in place with this tree's points and return the number of leaves scanned.

        Each query visits the node with the smallest lower bound next, and stops once that bound exceeds its
        k-th distance. If ``query_ids`` is given, points with the query's own id are excluded.
        """
        self._refuse_overflow(queries)
        n_scanned = 0
        sentinel = max_value_for_dtype(queries.dtype)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            active = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            frontier = np.full((len(active), len(self._low)), sentinel, queries.dtype)
            frontier[:, 0] = self._bounds(queries[active], np.zeros_like(active))
            while len(active):
                nodes = frontier[active - start].argmin(axis=1)
                bounds = frontier[active - start, nodes]
                is_active = (bounds < sentinel) & (
                    bounds <= nearest.distances[active, -1]
                )
                active = active[is_active]
                nodes = nodes[is_active]
                frontier[active - start, nodes] = sentinel

                is_inner = nodes < self._first_leaf
                for children in (2 * nodes[is_inner] + 1, 2 * nodes[is_inner] + 2):
                    frontier[active[is_inner] - start, children] = self._bounds(
                        queries[active[is_inner]], children
                    )

                query_indices = active[~is_inner]
                leaves = nodes[~is_inner] - self._first_leaf
                distances = self._distances(
                    queries[query_indices], self._points[leaves]
                )
                ids = self._ids[leaves]
                distances[self._is_padding[leaves]] = sentinel
                if query_ids is not None:
                    distances[ids == query_ids[query_indices, None]] = sentinel
                nearest.offer(query_indices, distances, ids)
                n_scanned += len(leaves)
        return n_scanned

    def _refuse_overflow(self, queries: np.ndarray) -> None:
        corners = np.stack([self._low[0], self._high[0]])
        query_max, point_max = (
            np.abs(vectors.astype(float)).max(axis=0, initial=0)
            for vectors in (queries, corners)
        )
        max_score = (
            query_max @ point_max
            if self._by_product
            else ((query_max + point_max) ** 2).sum()
        )
        if max_score >= 0.999 * max_value_for_dtype(queries.dtype):
            raise OverflowError(
                f"Scores as large as {max_score:.3g} could overflow; scale the vectors down"
            )

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to any point in its node's bounding box."""
        low, high = self._low[nodes], self._high[nodes]
        closest = (
            np.where(queries > 0, high, low)
            if self._by_product
            else np.clip(queries, low, high)
        )
        return self._distances(queries, closest[:, None])[:, 0]

    def _distances(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self._by_product:
            return -np.einsum("qpd,qd->qp", points, queries)
        diffs = points - queries[:, None]
        return np.einsum("qpd,qpd->qp", diffs, diffs)
