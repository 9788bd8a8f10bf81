"""A text classifier on averaged embeddings of hashed word and character n-grams (after Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftwatch.llm.labelled import sample_labelled_docs
from liftwatch.llm.tasks import SLICE_BYTES, Shared, with_computed_columns, map_slices
from liftwatch.llm.words import (
    TokenizedTexts,
    to_list,
    hashes_to_buckets,
    hash_strings,
    hash_windows,
    counts_to_offsets,
    counts_to_segment_ids,
    window_starts,
)
from liftwatch.sources.storage import releases_work_tables

CHARACTER_NGRAMS = (2, 3, 4)
# Replaces a word that repeats the previous one, which averaging would hide. Safe because no word contains a space.
_REPEAT_MARKER = " "


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per hash bucket and a softmax layer over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. The output layer is linear, so it is applied per bucket before averaging."""
        features = SubwordFeatures.of(texts, len(self.embeddings).bit_length() - 1)
        margins = features.average(self._margins) + (self.bias[1] - self.bias[0])
        return _softmax(np.stack([np.zeros_like(margins), margins]))[1]

    @cached_property
    def _margins(self) -> np.ndarray:
        return (self.embeddings @ (self.output[1] - self.output[0])).astype(float)


@releases_work_tables
def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 16 << 20,
    bits: int = 18,
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> SubwordModel:
    """Train a binary classifier with SGD. ``labels`` maps some ``doc_id`` values to a ``label`` of 0 or 1.

    Training uses a sample of at most ``sample_rows`` documents and ``sample_bytes`` of text, class-balanced
    where possible. Features are extracted on the executors. Scores are recalibrated to the class prior
    of the full label set. Unless both classes have examples, every text scores the smoothed prior,
    which is 0.5 if there are no labels.
    """
    sample = sample_labelled_docs(docs, labels, sample_rows, sample_bytes, seed)

    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            batch["draw"],
            batch["label"],
            *SubwordFeatures.of(batch["text"], bits).as_sparse_rows(),
        ]

    schema = "draw long, label int, buckets array<int>, weights array<float>"
    # Building the sparse rows takes 200 times the memory of the text, so use smaller slices than the default.
    examples = map_slices(
        sample.rows, schema, extract_features, slice_bytes=SLICE_BYTES // 8
    ).toArrow()
    class_counts = np.bincount(examples["label"].to_numpy(), minlength=2)
    rng = np.random.default_rng(seed)
    output = rng.normal(size=(2, dimensions)) / np.sqrt(dimensions)
    model = SubwordModel(
        np.zeros((1 << bits, dimensions), np.float32),
        output.astype(np.float32),
        np.zeros(2),
    )
    if class_counts.all():
        _run_sgd(model, examples, steps, learning_rate, rng)
    model.bias[1] += sample.prior_shift(*class_counts * class_counts.all())
    return model


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1. Each full text is scored independently, without a shuffle.

    Null texts and texts with no words get the zero vector, so only the bias determines their score. All words
    are weighted equally, regardless of text length. Identical texts and duplicate rows get the same score.
    Other columns pass through unchanged, including nulls. Empty input gives empty output.
    """
    broadcast_model = Shared(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        "score double",
        lambda batch: [broadcast_model.value.scores(batch["text"])],
    )


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a batch of texts. A text's vector is the mean over its words and word bigrams.

    A word's vector is the mean over its subwords (the ``part_*`` fields): the word itself and its character
    n-grams, with boundary markers. This gives out-of-vocabulary words a meaningful vector.
    """

    words: TokenizedTexts
    part_buckets: np.ndarray
    part_entries: np.ndarray
    pair_buckets: np.ndarray
    pair_owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bits: int) -> SubwordFeatures:
        words = TokenizedTexts.of(texts)
        bigram_starts = window_starts(words.owners, 2)
        codes = words.codes.copy()
        codes[
            bigram_starts[words.codes[bigram_starts] == words.codes[bigram_starts + 1]]
            + 1
        ] = len(words.vocabulary)
        words = TokenizedTexts(
            pa.concat_arrays([words.vocabulary, pa.array([_REPEAT_MARKER])]),
            codes,
            words.offsets,
        )

        delimited_vocab = "\t" + "\n\t".join(to_list(words.vocabulary)) + "\n"
        code_points = np.frombuffer(delimited_vocab.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_word_ids = counts_to_segment_ids(
            pc.utf8_length(words.vocabulary).to_numpy() + 2
        )
        word_hashes = hash_strings(words.vocabulary)
        ngram_starts = {n: window_starts(char_word_ids, n) for n in CHARACTER_NGRAMS}
        subword_hashes = np.concatenate(
            [
                word_hashes,
                *(hash_windows(code_points, idx, n) for n, idx in ngram_starts.items()),
            ]
        )
        word_ids = np.concatenate(
            [
                np.arange(len(word_hashes)),
                *(char_word_ids[idx] for idx in ngram_starts.values()),
            ]
        )
        bigram_buckets = hashes_to_buckets(
            hash_windows(word_hashes[codes], bigram_starts, 2), bits
        )
        return cls(
            words,
            hashes_to_buckets(subword_hashes, bits),
            word_ids,
            bigram_buckets,
            words.owners[bigram_starts],
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average a per-bucket value over each text's words and bigrams."""
        n_texts = len(self.words.counts)
        word_means = (
            np.bincount(self.part_entries, bucket_values[self.part_buckets])
            / self._n_parts
        )
        unigram_sums = np.bincount(
            self.words.owners, word_means[self.words.codes], n_texts
        )
        return (
            unigram_sums
            + np.bincount(self.pair_owners, bucket_values[self.pair_buckets], n_texts)
        ) / self._n_units

    def as_sparse_rows(self) -> tuple[pa.Array, pa.Array]:
        """Return each text's bucket indices and their weights in the text's mean."""
        text_word_keys, term_freqs = np.unique(
            self.words.owners << 32 | self.words.codes, return_counts=True
        )
        text_ids, word_ids = np.divmod(text_word_keys, 1 << 32)
        n_subwords = self._n_parts[word_ids]
        key_ids = counts_to_segment_ids(n_subwords)
        indices = (
            counts_to_offsets(self._n_parts)[word_ids[key_ids]]
            + np.arange(len(key_ids))
            - counts_to_offsets(n_subwords)[key_ids]
        )
        buckets_by_word = self.part_buckets[
            np.argsort(self.part_entries, kind="stable")
        ]
        keys = np.concatenate(
            [
                text_ids[key_ids] << 32 | buckets_by_word[indices],
                self.pair_owners << 32 | self.pair_buckets,
            ]
        )
        raw_weights = np.concatenate(
            [(term_freqs / n_subwords)[key_ids], np.ones(len(self.pair_owners))]
        )

        keys, inverse = np.unique(keys, return_inverse=True)
        text_ids, buckets = np.divmod(keys, 1 << 32)
        weights = (np.bincount(inverse, raw_weights) / self._n_units[text_ids]).astype(
            np.float32
        )
        offsets = counts_to_offsets(
            np.bincount(text_ids, minlength=len(self.words.counts))
        )
        return pa.ListArray.from_arrays(
            offsets, buckets.astype(np.int32)
        ), pa.ListArray.from_arrays(offsets, weights)

    @cached_property
    def _n_parts(self) -> np.ndarray:
        return np.bincount(self.part_entries)

    @cached_property
    def _n_units(self) -> np.ndarray:
        return np.maximum(2 * self.words.counts - 1, 1)


# Each bucket has a tiny weight in a text's mean, so embeddings need a much larger step size than the output layer.
_EMBEDDING_STEP_SIZE = 200


def _run_sgd(
    model: SubwordModel,
    examples: pa.Table,
    steps: int,
    rate: float,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy one example at a time over shuffled epochs, decaying the learning rate linearly to 0."""
    buckets, weights = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("buckets", "weights")
    )
    labels = to_list(examples["label"])
    draw_order = np.argsort(examples["draw"].to_numpy())
    order = np.concatenate(
        [rng.permutation(draw_order) for _ in range(steps // len(labels) + 1)]
    )
    for i, step_size in zip(order, np.linspace(rate, 0, steps).tolist()):
        vectors = model.embeddings.take(buckets[i], axis=0)
        hidden = weights[i] @ vectors
        error = _softmax(model.output @ hidden + model.bias)
        error[labels[i]] -= 1
        gradient = (step_size * _EMBEDDING_STEP_SIZE * error @ model.output).astype(
            np.float32
        )
        model.embeddings[buckets[i]] = vectors - np.outer(weights[i], gradient)
        model.output[:] -= step_size * np.outer(error, hidden) / (1 + hidden @ hidden)
        model.bias[:] -= step_size * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
