"""Validate the corpus jobs on the sample tables against SQL, the tokenizers library and held-out labels."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from liftwatch import cli
from liftwatch.llm import queries, queries_sql
from liftwatch.llm.tables import read_corpus_table
from tests.building import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "near_duplicate_groups",
        "line_dedup_digests",
        "benchmark_matches",
        "archived_pages",
    ],
)
def test_job_matches_sql(spark, sample_corpus, name):
    expected = run_sql(getattr(queries_sql, name.upper()), sample_corpus)
    assert_same_rows(getattr(queries, name)(spark, sample_corpus).toArrow(), expected)


def test_jobs_run_from_cli(spark, sample_corpus, tmp_path):
    assert len(cli.discover_jobs([queries])) == 14
    cli.main(
        [
            "nearest_embeddings",
            "--data-dir",
            sample_corpus,
            "--result",
            f"{tmp_path}/top.parquet",
        ],
        [queries],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/top.parquet").agg(F.max("rank"))
    ) == [(10,)]


def test_quality_measures_match_sql_and_labels(spark, sample_corpus):
    metrics = queries.quality_measures(spark, sample_corpus).toArrow()
    assert_same_rows(
        metrics.drop(["kept", "log_ratio"]),
        run_sql(queries_sql.QUALITY_BASE_MEASURES, sample_corpus),
    )
    labelled = metrics.join(
        run_sql("FROM labels", sample_corpus), "doc_id", join_type="inner"
    ).to_pandas()
    assert (labelled.kept == (~labelled.base_failed & (labelled.quality == 1))).all()


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_held_out_accuracy(spark, sample_corpus, name, label):
    scored = getattr(queries, name)(spark, sample_corpus).toPandas()
    assert len(scored) == read_corpus_table(spark, sample_corpus, "documents").count()
    assert scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(
        run_sql("FROM labels", sample_corpus).to_pandas()
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.97


@pytest.mark.parametrize(
    ("name", "learn", "score", "bar"),
    [
        ("toxicity_scores", "learn_lexicon", "score_toxicity", 0.5),
        ("quality_scores", "train_classifier", "classify", 0.3),
    ],
)
def test_score_at_threshold_predicts_positive_class(
    spark, sample_corpus, monkeypatch, name, learn, score, bar
):
    scores = when(col("doc_id") % 2 == 0, bar).otherwise(
        below_threshold := math.nextafter(bar, 0)
    )
    monkeypatch.setattr(queries, learn, lambda docs, labels: None)
    monkeypatch.setattr(
        queries, score, lambda docs, model: docs.withColumn("score", scores)
    )
    assert set(
        collect_rows(getattr(queries, name)(spark, sample_corpus), "score", "predicted")
    ) == {(bar, 1), (below_threshold, 0)}


def test_source_mix_samples_150_percent_of_corpus_by_weight(spark, sample_corpus):
    by_source = queries.source_mix(spark, sample_corpus).groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, sampled_sizes = map(
        np.array, zip(*collect_rows(by_source.agg(F.sum("taken"))))
    )
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    target_per_weight = (targets / np.resize([3, 1, 2], len(targets)))[
        targets < 2 * sizes
    ]
    assert target_per_weight == pytest.approx(target_per_weight[0])
    assert np.abs(sampled_sizes - targets).max() <= 32


def test_token_digests_match_tokenizers_library(spark, sample_corpus):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    expected = []
    for row in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_corpus
    ).to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(content).hexdigest() for content in contents),
            )
        )
    assert collect_rows(queries.token_digests(spark, sample_corpus)) == expected
