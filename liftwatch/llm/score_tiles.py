"""Exact integer scoring with dense float64 matrix products, and a running top-k of documents per item."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# float64 represents every integer below 2 ** 53 exactly, and impacts are below 2 ** 20.
EXACT_BITS = 53
IMPACT_BITS = 20


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse text-by-term matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class ItemTile:
    """Term weights for a small batch of items, indexed by a vocabulary of only the terms they contain.

    Products are computed ``tile_terms`` terms at a time, with each weight split into digits narrow enough
    to keep every partial sum below 2 ** 53. Scores are therefore exact regardless of BLAS summation order.
    """

    def __init__(self, weights: SparseMatrix, tile_terms: int):
        if np.bincount(weights.rows, weights.values).max() >= 2.0 ** (63 - IMPACT_BITS):
            raise OverflowError("An item is so long that its scores could overflow")
        self._weights = weights
        self._tile_terms = tile_terms
        self._vocabulary, self._columns = np.unique(weights.terms, return_inverse=True)
        self._digit_bits = EXACT_BITS - IMPACT_BITS - (tile_terms - 1).bit_length()

    def scores(self, impacts: SparseMatrix) -> np.ndarray:
        """Return the item-by-document score matrix."""
        weights = self._weights
        last_column = len(self._vocabulary) - 1
        columns = np.minimum(
            np.searchsorted(self._vocabulary, impacts.terms), last_column
        )
        columns[self._vocabulary[columns] != impacts.terms] = -1
        scores = np.zeros((weights.n_rows, impacts.n_rows), np.int64)
        for start in range(0, last_column + 1, self._tile_terms):
            term_range = range(start, min(start + self._tile_terms, last_column + 1))
            doc_tile = _to_dense(impacts, columns, impacts.values, term_range)
            for shift in range(
                0, int(weights.values.max()).bit_length(), self._digit_bits
            ):
                digits = (weights.values >> shift) & ((1 << self._digit_bits) - 1)
                scores += (
                    _to_dense(weights, self._columns, digits, term_range) @ doc_tile.T
                ).astype(np.int64) << shift
        return scores


class TopKAccumulator:
    """Tracks the ``k`` highest ``scores`` and their ``doc_ids`` for each item, best first.

    ``thresholds`` has a row of scores and a row of ids, giving the entry a document must outrank for each item.
    Empty slots hold the item's threshold. A threshold score of 0 means no threshold.
    """

    def __init__(self, thresholds: np.ndarray, k: int):
        self._bars = thresholds[:, :, np.newaxis]
        self.scores, self.doc_ids = self._bars.repeat(k, axis=2)

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the item and slot indices of all slots that contain a document."""
        threshold_scores, threshold_ids = self._bars
        return np.nonzero(
            (self.scores > 0)
            & ((self.scores != threshold_scores) | (self.doc_ids != threshold_ids))
        )

    def offer(self, item_offset: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile of scores into the top-k. Ties, including with the k-th score, go to the smaller id."""
        k = self.scores.shape[1]
        kth_scores = self.scores[item_offset : item_offset + len(scores), -1:]
        is_candidate = scores >= np.maximum(kth_scores, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = is_candidate.any(axis=0)
        items = item_offset + rows
        scores = np.hstack([self.scores[items], scores[rows][:, columns]])
        doc_ids = np.hstack(
            [self.doc_ids[items], np.tile(doc_ids[columns], (len(rows), 1))]
        )
        top_indices = np.lexsort((doc_ids, -scores))[:, :k]
        self.scores[items], self.doc_ids[items] = (
            np.take_along_axis(x, top_indices, axis=1) for x in (scores, doc_ids)
        )


def _to_dense(
    matrix: SparseMatrix, columns: np.ndarray, values: np.ndarray, term_range: range
) -> np.ndarray:
    in_range = (columns >= term_range.start) & (columns < term_range.stop)
    tile = np.zeros((matrix.n_rows, len(term_range)))
    tile[matrix.rows[in_range], columns[in_range] - term_range.start] = values[in_range]
    return tile
