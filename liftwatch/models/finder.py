"""Executor-side k-nearest-neighbour (k-NN) search over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from liftwatch.models.geometry import BoundingBoxes, KDTree, NeighbourIndex

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTANCE_COLUMN = "squared_distance"
# Coordinates beyond this would overflow when squared.
_MAX_MAGNITUDE = 1e150


@dataclass(frozen=True)
class KnnQuery:
    """A query for the ``k`` nearest examples by Euclidean distance on ``features``.

    Ties are broken by the ``order`` columns, which must form a unique key. If ``apart`` names a
    column, examples with the same value in that column as the query point are excluded.
    """

    features: tuple[str, ...]
    k: int
    order: tuple[str, ...]
    apart: str | None = None

    @property
    def point_columns(self) -> tuple[str, ...]:
        return (*self.features, self.apart) if self.apart else self.features

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the batch's feature matrix, with nulls converted to NaN."""
        points = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in self.features]
        )
        if (np.abs(points) > _MAX_MAGNITUDE).any():
            raise OverflowError(
                f"Distances can't be computed for features beyond {_MAX_MAGNITUDE}"
            )
        return points


class NeighbourFinder:
    """Runs a k-NN query against an in-memory table of examples."""

    def __init__(self, examples: pa.Table, query: KnnQuery):
        self._search = query
        self._examples = examples.sort_by([(name, "ascending") for name in query.order])
        self._group_names = pc.unique(examples[query.apart]) if query.apart else None
        self._index = NeighbourIndex(
            query.points(self._examples), self._groups(self._examples)
        )

    def neighbours(
        self, batch: pa.Table | pa.RecordBatch, fields: Sequence[str], reach=np.inf
    ) -> pa.Array:
        """Return the ``fields`` of each row's neighbours within squared distance ``reach``, nearest first.

        Rows with a null feature have no neighbours.
        """
        points = self._search.points(batch)
        groups = self._groups(batch)
        is_complete = ~np.isnan(points).any(axis=1)
        reach = np.broadcast_to(reach, is_complete.shape)[is_complete]
        indices, distances = self._index.nearest(
            points[is_complete],
            self._search.k,
            None if groups is None else groups[is_complete],
            reach,
        )
        valid = np.isfinite(distances) & (distances <= reach[:, None])
        counts = np.zeros(len(points), dtype=int)
        counts[is_complete] = valid.sum(axis=1)
        columns = [
            (
                distances[valid]
                if name == DISTANCE_COLUMN
                else self._examples[name].take(indices[valid]).combine_chunks()
            )
            for name in fields
        ]
        return _build_list_array(
            counts, pa.StructArray.from_arrays(columns, names=fields)
        )

    def _groups(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray | None:
        return (
            _encode_values(batch[self._search.apart], self._group_names)
            if self._search.apart
            else None
        )


class CellRouter:
    """Routes each point to the cells that may contain closer examples than those found in its own cell.

    ``cell_stats`` has one row per non-empty ``cell``: the bounding box (``low``, ``high``) of its examples,
    and ``owner``, their value in the query's ``apart`` column if they all share the same one.
    """

    def __init__(self, tree: KDTree, cell_stats: pa.Table, query: KnnQuery):
        self._cuts, self._search = tree, query
        cell_ids = cell_stats["cell"].to_numpy()
        low = np.full((len(tree.axes), len(query.features)), np.inf)
        high = -low
        low[cell_ids] = query.points(pa.Table.from_struct_array(cell_stats["low"]))
        high[cell_ids] = query.points(pa.Table.from_struct_array(cell_stats["high"]))
        self._boxes = BoundingBoxes(low, high)
        if query.apart:
            self._owner_names = pc.unique(cell_stats["owner"].drop_null())
            self._owners = np.full(len(low), -1)
            self._owners[cell_ids] = _encode_values(
                cell_stats["owner"], self._owner_names
            )

    def cells(self, batch: pa.RecordBatch, ranks: range) -> pa.Array:
        """Return the candidate cells within each row's ``reach`` whose rank by distance is in ``ranks``."""
        points = self._search.points(batch)
        own_cells = self._cuts.locate(points)
        groups = (
            _encode_values(batch[self._search.apart], self._owner_names)
            if self._search.apart
            else None
        )
        counts = np.zeros(len(points), dtype=int)
        selected_cells = [np.empty(0, dtype=int)]
        for row_idx, cell_ids, distances in self._boxes.within(
            points, batch["reach"].to_numpy()
        ):
            is_candidate = cell_ids != own_cells[row_idx]
            if groups is not None:
                is_candidate &= (groups[row_idx] < 0) | (
                    groups[row_idx] != self._owners[cell_ids]
                )
            order = np.flatnonzero(is_candidate)[
                np.lexsort((distances[is_candidate], row_idx[is_candidate]))
            ]
            rank = np.arange(len(order)) - np.searchsorted(
                row_idx[order], row_idx[order]
            )
            order = order[(ranks.start <= rank) & (rank < ranks.stop)]
            np.add.at(counts, row_idx[order], 1)
            selected_cells.append(cell_ids[order])
        return _build_list_array(counts, pa.array(np.concatenate(selected_cells)))


def _encode_values(values: pa.Array, categories: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=categories).fill_null(-1).to_numpy()


def _build_list_array(counts: np.ndarray, items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], counts.cumsum()]).astype(np.int32), items
    )
