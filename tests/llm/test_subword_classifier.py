"""The low-quality texts in these tests are synthetic."""

from __future__ import annotations

import random
import zlib
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from liftwatch.llm.labelled import sample_labelled_docs, select_training_labels
from liftwatch.llm.subword_classifier import (
    SubwordFeatures,
    SubwordModel,
    classify,
    train_classifier,
)
from liftwatch.llm.words import GOLDEN, mix_bits
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def random_junk_text(rng: random.Random) -> str:
    repeated_words = " ".join(
        word for word in random_text(rng, 4).split() for _ in range(15)
    )
    return rng.choice(
        [
            repeated_words,
            random_text(rng, 60).upper(),
            random_text(rng, 60).replace(" ", "%%% "),
        ]
    )


def test_training_and_scoring_compute_same_feature_mean():
    features = SubwordFeatures.of(
        pa.array([*EDGE_CASE_TEXTS, "to be be or not to be"]), bits=8
    )
    bucket_values = np.random.default_rng(0).normal(size=256)
    buckets, weights = (rows.to_pylist() for rows in features.as_sparse_rows())
    assert [sum(row_weights) for row_weights in weights] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 1]
    )
    means = [
        bucket_values[row_buckets] @ row_weights
        for row_buckets, row_weights in zip(buckets, weights)
    ]
    assert features.average(bucket_values) == pytest.approx(means, abs=1e-6)


def test_scores_match_reference_softmax_of_mean_embeddings(spark):
    rng = random.Random(2)
    model = SubwordModel(
        *map(np.random.default_rng(2).standard_normal, [(64, 3), (2, 3), 2])
    )

    def embed_ngram(items: list[int]) -> np.ndarray:
        ngram_hash = reduce(
            lambda acc, item: (acc * int(GOLDEN) + item) % 2**64, items, len(items)
        )
        return model.embeddings[mix_bits(np.array([ngram_hash], np.uint64))[0] % 64]

    def embed_word(word: str) -> np.ndarray:
        code_points = list(map(ord, f"\t{word}\n"))
        subword_vectors = [
            embed_ngram(code_points[i : i + n])
            for n in (2, 3, 4)
            for i in range(len(code_points) - n + 1)
        ]
        return np.mean(
            [model.embeddings[xxh3_64_intdigest(word.encode()) % 64], *subword_vectors],
            axis=0,
        )

    def compute_expected_score(text: str | None) -> float:
        words = [
            " " if word == previous else word
            for previous, word in pairwise([None, *split_words(text)])
        ]
        bigrams = pairwise(xxh3_64_intdigest(word.encode()) for word in words)
        hidden = np.mean(
            [*map(embed_word, words), *map(embed_ngram, bigrams)] or [np.zeros(3)],
            axis=0,
        )
        exp_logits = np.exp(model.output @ hidden + model.bias)
        return exp_logits[1] / exp_logits.sum()

    texts = [
        *EDGE_CASE_TEXTS,
        *(random_junk_text(rng) for _ in range(10)),
        *(random_text(rng, rng.randint(1, 20)) for _ in range(100)),
    ]
    actual = collect_rows(
        classify(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_classifies_held_out_texts_and_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 60) if doc_id % 4 else random_junk_text(rng)
        for doc_id in range(400)
    ]
    docs = documents(spark, enumerate(texts)).withColumn("label", lit("x"))
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    model = train_classifier(docs, labels, bits=14, steps=3000)
    scores = collect_rows(
        classify(docs.filter("doc_id >= 200"), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        doc_id % 4 > 0 for doc_id in range(200, 400)
    ]
    assert (
        train_classifier(docs.repartition(3), labels, bits=14, steps=3000).embeddings
        == model.embeddings
    ).all()

    junk_suffix_text = f"{random_text(rng, 2000)} {random_text(rng, 300_000).upper()}"
    rows = [
        (0, None),
        (1, ""),
        (2, " "),
        *[(3, texts[201])] * 2,
        (4, junk_suffix_text),
        (None, texts[201]),
    ]
    scored = classify(documents(spark, rows).withColumn("score", lit("x")), model)
    *empty_scores, original_score, duplicate_score, long_text_score, null_id_score = (
        score for _, score in collect_rows(scored, "doc_id", "score")
    )
    assert empty_scores == pytest.approx(
        [1 / (1 + np.exp(model.bias[0] - model.bias[1]))] * 3
    )
    assert original_score == duplicate_score == null_id_score == scores[1][1]
    assert long_text_score < 0.3


def test_score_falls_back_to_class_prior_when_a_class_is_missing(spark):
    docs = documents(spark, enumerate(["a", "b", "c"]))
    labels = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
    assert classify(
        docs, train_classifier(docs, labels, bits=4)
    ).first().score == pytest.approx(3 / 4)
    untrained = train_classifier(docs.limit(0), labels.limit(0), bits=4)
    assert (
        classify(docs, untrained).first().score,
        classify(docs.limit(0), untrained).count(),
    ) == (0.5, 0)


def test_sample_respects_size_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(doc_id, "x" * (10 if doc_id % 2 else 100)) for doc_id in [*range(60), 5, 5]],
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, n % 2) for n in range(50)),
            (0, 1),
            (50, None),
            (51, 2),
            (None, 1),
            (99, 1),
        ],
    )
    sample = sample_labelled_docs(docs, labels, max_rows=20, max_bytes=700, seed=0)
    assert (sample.n_negative, sample.n_positive) == (24, 25)
    assert collect_rows(sample.rows.groupBy("label").count()) == [(0, 3), (1, 10)]


def test_training_excludes_held_out_labels(spark):
    labels = select_training_labels(
        spark.range(-20, 80).selectExpr("id AS doc_id", "1 AS quality"), "quality"
    )
    assert collect_rows(labels, "doc_id") == [
        (n,) for n in range(-20, 80) if zlib.crc32(str(n).encode()) % 5
    ]
