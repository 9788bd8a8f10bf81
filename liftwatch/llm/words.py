"""Vectorized tokenization of text batches into integer arrays, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, where text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    String operations run once per entry in the vocabulary, which is much smaller than the full text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (space, tab, LF, VT, FF and CR). Null texts have no words."""
        words, offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_segment_ids(self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one integer per vocabulary entry."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.offsets)

    def joined(self, vocab_values: pa.Array) -> pa.Array:
        """Map each word to its string or bytes in ``vocab_values`` and concatenate per text, with no separator."""
        tokens = pa.ListArray.from_arrays(self.offsets, vocab_values.take(self.codes))
        return pc.binary_join(tokens, pa.scalar("", vocab_values.type))


def count_words(texts: pa.Array) -> np.ndarray:
    return np.diff(_split_words(texts)[1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to one segment id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def to_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def window_starts(segment_ids: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of all length-``n`` windows that lie within a single segment."""
    end_ids = segment_ids[n - 1 :]
    return np.flatnonzero(segment_ids[: len(end_ids)] == end_ids)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Combine the ``n`` hashes from each start position into one order-sensitive hash."""
    combined = np.full(len(starts), n, np.uint64)
    for step in range(n):
        combined = combined * GOLDEN + hashes[step:][starts]
    return mix_bits(combined)


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes & np.uint64((1 << bits) - 1)).view(np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
