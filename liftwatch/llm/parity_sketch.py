"""Parity sketches, about 1/20 the size of their sets, for pruning most dissimilar pairs (Sandes et al., 2020).

Each token flips one bit. A shared token flips the same bit in both sketches, so their Hamming distance is a
lower bound on the size of the symmetric difference. Widths are powers of two, and the wider sketch is
XOR-folded to match the narrower one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, least, lit, sequence, size

_MIN_BITS = 256


def sketch_of(tokens: np.ndarray) -> np.ndarray:
    n_bits = max(_MIN_BITS, 2 << len(tokens).bit_length())
    return np.packbits(np.bincount(tokens % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sketched sets."""
    width = least(size(left), size(right))

    def fold_word(sketch: Column, index: Column) -> Column:
        indices = sequence(index, size(sketch) - 1, width)
        return aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(sketch[i])
        )

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(
            fold_word(left, index).bitwiseXOR(fold_word(right, index))
        )

    return aggregate(sequence(lit(0), width - 1), lit(0), add_word_distance)


def difference_lower_bounds(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], is_candidate: np.ndarray
) -> np.ndarray:
    """Return a matrix with the `difference_lower_bound` of each candidate pair and 0 elsewhere."""
    widths = (
        np.minimum.outer(list(map(len, left)), list(map(len, right))) * is_candidate
    )
    bounds = np.zeros(widths.shape, np.int64)
    for width in {*map(len, left), *map(len, right)}:
        width_mask = widths == width
        rows = np.flatnonzero(width_mask.any(axis=1))
        columns = np.flatnonzero(width_mask.any(axis=0))
        if len(rows):
            left_folded = _xor_fold(left, rows, width)
            right_folded = _xor_fold(right, columns, width)
            distances = np.zeros((len(rows), len(columns)), np.int32)
            for left_words, right_words in zip(left_folded.T, right_folded.T):
                distances += np.bitwise_count(
                    np.bitwise_xor.outer(left_words, right_words)
                )
            bounds[np.ix_(rows, columns)] += (
                distances * width_mask[np.ix_(rows, columns)]
            )
    return bounds


def _xor_fold(
    sketches: Sequence[np.ndarray], indices: np.ndarray, width: int
) -> np.ndarray:
    return np.stack(
        [np.bitwise_xor.reduce(sketches[i].reshape(-1, width)) for i in indices]
    ).view(np.uint64)
