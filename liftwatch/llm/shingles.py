"""Shingle sets sorted in a global rarest-first order, with adaptive prefix filtering."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftwatch.llm.words import (
    TokenizedTexts,
    hashes_to_buckets,
    hash_strings,
    hash_windows,
    counts_to_offsets,
    counts_to_segment_ids,
    window_starts,
)

# Token layout, from the most significant bits: frequency level (5 bits), inverted length (6) and hash (52).
_HASH_BITS = 52
_LEVEL_SHIFT = 58
_HIGHEST_LEVEL = 31
_LONGEST = 63
# Expected number of other documents containing a shingle whose count is indistinguishable from noise.
EXPECTED_RANDOM_MATCHES = 0.01
# Verification cost per shingle, relative to a cost of 1 for indexing a token or counting a match.
VERIFY_COST = 0.25


def hash_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every shingle, including duplicates, and the per-text offsets."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(n_words - words.counts, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
    )
    starts = window_starts(counts_to_segment_ids(words.counts + padding), n_words)
    hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))[codes]
    byte_offsets = counts_to_offsets(
        np.append(pc.binary_length(words.vocabulary), 0)[codes]
    )
    counts = np.maximum(words.counts + padding - n_words + 1, 0)
    return (
        hash_windows(hashes, starts, n_words),
        byte_offsets[starts + n_words] - byte_offsets[starts],
        counts_to_offsets(counts),
    )


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted token sets. Any global order finds all similar pairs; rarest-first is efficient.

    Shingles are ordered by how far their bucket's count exceeds the median, in power-of-two multiples of
    ``noise``. Within a level, longer shingles come first because long words tend to be rare.
    """

    n_words: int
    threshold: Fraction
    levels: np.ndarray
    noise: float

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, n_words: int, threshold: Fraction
    ) -> Shingler:
        median_count = float(np.median(counts))
        noise = math.sqrt(median_count + 1)
        levels = np.zeros(len(counts), np.uint8)
        for level in range(1, _HIGHEST_LEVEL + 1):
            levels += counts >= math.ceil(median_count + noise * 2**level)
        return cls(n_words, threshold, levels, noise)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, lengths, offsets = hash_shingles(texts, self.n_words)
        levels = self.levels[
            hashes_to_buckets(hashes, len(self.levels).bit_length() - 1)
        ].astype(np.int64)
        inverted_lengths = np.maximum(_LONGEST - lengths, 0)
        tokens = (
            levels << _LEVEL_SHIFT
            | inverted_lengths << _HASH_BITS
            | (hashes >> 64 - _HASH_BITS).view(np.int64)
        )
        return [
            _deduplicate_sorted(tokens[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]

    def overlap(self, size: int) -> int:
        """Return the minimum overlap of a set of this size with a similar set, which is also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def fewest_matches(self, size: int) -> int:
        """Return a lower bound on the prefix matches required by any set of this size or larger."""
        return min(self.overlap(size), 1 + size // 64)

    def prefix(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the lowest-cost prefix of a set and the number of matches ``m`` it requires.

        A similar set is missing at most ``size - overlap`` of the tokens, so if both prefixes exceed that
        length by at least ``m``, they share at least ``m`` tokens (Wang, Li and Feng, 2012). Each extra token
        adds the cost of indexing it and scanning its postings, but at most postings / ``m`` documents are verified.
        """
        size = len(tokens)
        if not size:
            return tokens, 0
        max_missing = size - self.overlap(size)
        min_matches = self.fewest_matches(size)
        matches = np.arange(
            min_matches, min(self.overlap(size), min_matches + max_missing) + 1
        )
        levels = tokens[: max_missing + matches[-1]] >> _LEVEL_SHIFT
        n_postings = np.cumsum(
            np.where(levels > 0, self.noise * 2.0**levels, EXPECTED_RANDOM_MATCHES)
        )[max_missing + matches - 1]
        required_matches = int(
            matches[
                np.argmin(
                    matches + n_postings + VERIFY_COST * size * n_postings / matches
                )
            ]
        )
        return tokens[: max_missing + required_matches], required_matches


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets indexed by ``left`` and ``right``, using binary matrix products."""
    values = np.concatenate(sets)
    set_ids = counts_to_segment_ids([len(tokens) for tokens in sets])
    order = np.argsort(values)
    values, set_ids = values[order], set_ids[order]
    is_duplicate = np.append(False, values[1:] == values[:-1])[: len(values)]
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(columns // 2048, prepend=-1)), len(columns)]
    ):
        membership = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        membership[set_ids[start:stop], columns[start:stop] - columns[start]] = 1
        sizes += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes


def _deduplicate_sorted(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
