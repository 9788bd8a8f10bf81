"""The low-quality texts in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from liftwatch.llm.hashed_counts import count_hashes
from liftwatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.building import collect_rows
from tests.llm.corpus import documents, random_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        "a b": (2, 2, 0, 0, 0),
        "c a b c": (4, 4, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "é\u00a0\U0001f600 #*$%&|<>@": (2, 12, 8, 0, 0),
        "x\n\n\n \n \nx\nx \ny\nx": (5, 5, 0, 2, 0),
        "go on and " * 300_000: (900_000, 2_100_000, 0, 0, 900_000),
    }
    metrics = apply_quality_rules(
        documents(spark, enumerate(cases)).coalesce(1), np.zeros(4)
    )
    assert [row[1:] for row in collect_rows(metrics, "doc_id", *COUNT_COLUMNS)] == list(
        cases.values()
    )


def test_rule_thresholds_are_inclusive(spark):
    def make_words(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    at_limit = f"{make_words(0, 13)} {make_words(0, 39)}"
    over_limit = f"{make_words(0, 14)} {make_words(0, 39)}"
    rows = [
        (1, make_words(0, 49)),
        *[(2, make_words(0, 50))] * 2,
        (3, at_limit),
        (None, over_limit),
    ]
    docs = documents(spark, rows).withColumns(
        {"kept": lit("x"), "n_words": lit(None).cast("string")}
    )
    scored = apply_quality_rules(docs, np.full(4, -0.5), min_log_ratio=-0.5)
    expected = [
        (1, True, False),
        *[(2, False, True)] * 2,
        (3, False, True),
        (None, True, False),
    ]
    assert collect_rows(scored, "doc_id", "base_failed", "kept") == expected


def test_log_ratios_for_single_word_documents(spark):
    """Each text has two n-grams, its word and its word shape. Raw counts are halved to match the trusted total."""
    raw_docs = documents(spark, enumerate(["good", "BAD!"]))
    log_ratios = fit_log_ratios(raw_docs.filter("doc_id = 0"), raw_docs, smoothing=1)
    actual = [
        ratio
        for _, ratio in collect_rows(
            apply_quality_rules(raw_docs, log_ratios), "doc_id", "log_ratio"
        )
    ]
    assert actual == pytest.approx([np.log(2 / 1.5), np.log(1 / 1.5)])


def test_log_ratios_match_exact_count_reference(spark):
    """There are few enough n-grams to avoid hash collisions. A word without letters is its own word shape."""
    rng, vocabulary = random.Random(4), [
        "one",
        "two",
        "Two,",
        "LOUD",
        "LOUD!!",
        "A",
        "3.5",
        "#",
        "é-è",
    ]
    texts = [
        " ".join(rng.choices(vocabulary[: rng.randint(3, 9)], k=rng.randint(1, 30)))
        for _ in range(200)
    ]

    def extract_ngrams(text: str) -> list:
        shapes = [
            re.sub(r"\w+", "W" if word.isupper() and len(word) > 1 else "w", word)
            for word in text.split()
        ]
        return [*text.split(), *shapes, *pairwise(text.split()), *pairwise(shapes)]

    trusted, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:40], texts)
    )
    log_ratios = {
        ngram: math.log((trusted[ngram] + 5) / (n * trusted.total() / raw.total() + 5))
        for ngram, n in raw.items()
    }
    docs = documents(spark, enumerate(texts))
    scored = apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id < 40"), docs, bits=20)
    )
    expected = [fmean(map(log_ratios.get, extract_ngrams(text))) for text in texts]
    assert [
        ratio for _, ratio in collect_rows(scored, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


def test_filters_out_junk_and_keeps_unseen_prose(spark):
    rng = random.Random(1)
    junk_texts = [
        random_text(rng, 80).upper().replace(" ", rng.choice(["!! ", " | ", "### "]))
        for _ in range(20)
    ]
    docs = documents(
        spark, enumerate([*(random_text(rng, 80) for _ in range(100)), *junk_texts])
    )
    scored = apply_quality_rules(docs, fit_log_ratios(docs.filter("doc_id < 30"), docs))
    assert collect_rows(scored.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(100)
    ]


def test_counts_hashes_across_partitions_and_handles_empty_input(spark):
    docs = documents(spark, enumerate(["x"] * 10)).repartition(3)
    counts = count_hashes(
        docs,
        lambda texts: np.tile(np.array([1, 8191, 8193], np.uint64), len(texts)),
        13,
    )
    assert {bucket: counts[bucket] for bucket in np.flatnonzero(counts)} == {
        1: 20,
        8191: 10,
    }
    assert not fit_log_ratios(docs.limit(0), docs).any()
    assert apply_quality_rules(docs.limit(0), np.zeros(4)).count() == 0
