"""Quality rules based on text statistics and a hashed n-gram likelihood ratio (following Xie et al., 2023)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftwatch.llm.hashed_counts import count_hashes
from liftwatch.llm.tasks import Shared, with_computed_columns
from liftwatch.llm.words import (
    TokenizedTexts,
    hashes_to_buckets,
    hash_strings,
    hash_windows,
    counts_to_segment_ids,
    segment_sums,
    window_starts,
)

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, *, bits: int = 18, smoothing: float = 5.0
) -> np.ndarray:
    """Return the log probability ratio of trusted texts to the raw corpus for each of ``2 ** bits`` hash buckets.

    Both multinomials are fitted on the full text of every document. The features are unigrams and bigrams
    of words and of word shapes, which capture all-caps runs and stray symbols in any language. Raw counts
    are scaled to the trusted total, and ``smoothing`` is added to both so that rare buckets carry little
    signal. If either table has no words, all log ratios are 0.
    """
    trusted_counts, raw_counts = (
        count_hashes(
            docs, lambda texts: _hash_ngrams(TokenizedTexts.of(texts))[0], bits
        )
        for docs in (trusted, raw)
    )
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(1 << bits)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.4,
) -> DataFrame:
    """Compute quality metrics and filter flags for each text without a shuffle. Adds or replaces these columns:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters that are in `SYMBOLS`;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    - ``log_ratio``: the mean of the `fit_log_ratios` values over the text's n-grams;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. The default rejects texts
      whose n-grams are on average 1.5 times as likely in the raw corpus as in trusted texts.

    Results are deterministic, so identical texts and duplicate rows get the same values. Values exactly at a
    threshold pass. All metrics are 0 for null and empty texts, and long texts are not truncated. Other
    columns pass through unchanged, including nulls, and empty input produces empty output.
    """
    shared_ratios = Shared(docs.sparkSession, log_ratios)
    bits = len(log_ratios).bit_length() - 1

    def compute_metrics(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(batch["text"])
        hashes, row_indices = _hash_ngrams(words)
        log_ratio_sums = np.bincount(
            row_indices,
            shared_ratios.value[hashes_to_buckets(hashes, bits)],
            len(batch),
        )
        return [
            words.counts,
            words.total(pc.utf8_length(words.vocabulary)),
            words.total(pc.count_substring_regex(words.vocabulary, f"[{SYMBOLS}]")),
            _count_duplicate_lines(batch["text"]),
            _count_repeated_words(words),
            log_ratio_sums
            / np.maximum(np.bincount(row_indices, minlength=len(batch)), 1),
        ]

    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    failed = (col("n_words") < min_words) | too_repetitive
    flags = {
        "base_failed": failed,
        "kept": ~failed & (col("log_ratio") >= min_log_ratio),
    }
    return with_computed_columns(docs, _METRICS_SCHEMA, compute_metrics).withColumns(
        flags
    )


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram and the row index of its text."""
    shapes = pc.replace_substring_regex(
        words.vocabulary, r"[\pL\pM\pN]+", "\n"
    ).dictionary_encode()
    is_all_caps = np.asarray(pc.utf8_is_upper(words.vocabulary)) & (
        np.asarray(pc.utf8_length(words.vocabulary)) > 1
    )
    vocab_hashes = (
        hash_strings(words.vocabulary),
        hash_strings(shapes.dictionary)[shapes.indices.to_numpy()] + is_all_caps,
    )
    bigram_starts = window_starts(words.owners, 2)
    unigram_hashes = [lookup[words.codes] for lookup in vocab_hashes]
    hashes = [
        *unigram_hashes,
        *(hash_windows(unigrams, bigram_starts, 2) for unigrams in unigram_hashes),
    ]
    return np.concatenate(hashes), np.concatenate(
        [words.owners] * 2 + [words.owners[bigram_starts]] * 2
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines.values))) > 0
    row_indices = counts_to_segment_ids(np.diff(lines.offsets))[has_word]
    distinct = np.unique(
        _dictionary_encode(lines.values)[has_word] * len(texts) + row_indices
    )
    return np.bincount(row_indices, minlength=len(texts)) - np.bincount(
        distinct % len(texts), minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated n-grams, dictionary-encoding one word at a time to avoid collisions."""
    starts = window_starts(words.owners, REPEAT_WINDOW)
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _dictionary_encode(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[np.add.outer(starts, np.arange(REPEAT_WINDOW))] = True
    return segment_sums(is_covered, words.offsets)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
