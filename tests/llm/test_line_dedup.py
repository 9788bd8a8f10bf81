from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from liftwatch.llm import key_filter
from liftwatch.llm.line_dedup import dedup_lines
from liftwatch.llm.perfect_hash import PerfectHash
from liftwatch.settings import BROADCAST_BYTES
from tests.building import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


@pytest.fixture(params=["broadcast", "routed"])
def either_way(request, configure):
    if request.param == "routed":
        configure(BROADCAST_BYTES, -1)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        0, 2**64, size=(n_keys, 2), dtype=np.uint64
    )
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.bits) <= 4 * n_keys + 512


def test_dedup_matches_hand_computed_result(spark, either_way):
    rows = [
        (
            5,
            "Shared line\n123456789\nÉÉÉÉÉÉÉÉÉÉ\nonly here, twice\nonly here, twice\n\tSHARED LINE\r",
        ),
        *[(3, " shared line\nshared line\n123456789\néééééééééé")] * 2,
        *[(9, "shared line")] * 2,
        (None, "shared line\nonly here, twice"),
        (1, None),
        (2, ""),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("x") for name in ("N_Lines", "copies", "a.b", "_0", "low")}
    )
    deduped = dedup_lines(docs)
    assert deduped.columns == [
        "doc_id",
        "copies",
        "a.b",
        "_0",
        "low",
        "text",
        "n_lines",
        "n_dropped",
    ]
    assert collect_rows(deduped, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, "", 1, 0),
        (2, "", 1, 0),
        *[(3, rows[1][1], 4, 0)] * 2,
        (5, "123456789\nÉÉÉÉÉÉÉÉÉÉ\nonly here, twice\nonly here, twice", 6, 2),
        *[(9, "", 1, 1)] * 2,
        (None, "shared line\nonly here, twice", 2, 0),
    ]


def test_matches_brute_force_with_many_shards_and_hot_key(spark, either_way):
    rng = random.Random(3)
    pool = [random_text(rng, rng.randrange(5)) for _ in range(300)] + [
        "a line that most documents have"
    ] * 100
    long_text = "\n".join([*(random_text(rng, 8) for _ in range(40_000)), pool[-1]])
    texts = [
        *("\n".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        long_text,
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower().decode()].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        key = line.encode().strip().lower().decode()
        return (
            len(key) < 10
            or len(doc_ids_by_line[key]) < 3
            or doc_id == min(doc_ids_by_line[key])
        )

    expected = (
        [line for line in (text or "").split("\n") if should_keep(doc_id, line)]
        for doc_id, text in enumerate(texts)
    )
    result = dedup_lines(
        documents(spark, enumerate(texts)), min_docs=3, shard_lines=20, lane_probes=2000
    )
    assert collect_rows(result, "doc_id", "text") == list(
        enumerate(map("\n".join, expected))
    )


def test_empty_input_returns_no_rows(spark, either_way):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_small_index_avoids_shuffling_documents(spark):
    deduped = dedup_lines(documents(spark, enumerate(["the same long line"] * 2)))
    assert "Exchange" not in deduped._jdf.queryExecution().executedPlan().toString()


def test_large_index_shuffles_only_documents_with_dropped_lines(
    spark, configure, monkeypatch
):
    def spy_join(df, *args, join=key_filter.salted_join):
        shuffled_counts.append(df.count())
        return join(df, *args)

    shuffled_counts = []
    configure(BROADCAST_BYTES, -1)
    monkeypatch.setattr(key_filter, "salted_join", spy_join)
    texts = [
        f"a line of document {doc_id}" if doc_id % 10 else "the same long line"
        for doc_id in range(1000)
    ]
    assert (
        dedup_lines(documents(spark, enumerate(texts))).filter("n_dropped > 0").count()
        == 99
    )
    assert shuffled_counts[0] in range(99, 120)
