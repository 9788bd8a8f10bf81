"""All documents in these tests, including the low-quality ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from liftwatch.llm.bpe import unpack_token_ids
from liftwatch.llm.labelled import read_training_labels
from liftwatch.llm.queries import MIN_QUALITY, resolve_tokenizer_file
from liftwatch.llm.subword_classifier import train_classifier
from liftwatch.sources.storage import store
from tests.building import collect_rows
from tests.llm.corpus import create_df, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    footer = random_text(random.Random(2), 6)
    texts = {doc_id: f"{random_text(rng, 120)}\n{footer}" for doc_id in range(60)}
    texts |= {
        doc_id: random_text(rng, 120).upper().replace(" ", "!! ")
        for doc_id in range(60, 90)
    }
    texts |= {
        90: texts[1],
        91: f"ba {texts[2]}",
        92: random_text(rng, 9000),
        93: None,
        94: "",
        None: random_text(rng, 50),
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    labels = create_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 60)) for doc_id in range(30, 80)],
    )
    store(labels, f"{tmp_path}/labels.parquet")

    extra_columns = {
        name: lit(name) for name in ("score", "n_lines", "rest", "row", "draw")
    }
    stage_dfs = [create_df(spark, SCHEMA, [*rows, rows[5]]).withColumns(extra_columns)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            store(stage(spark, stage_dfs[-1], str(tmp_path)), f"{tmp_path}/{name}")
        )
    for df in stage_dfs[1:-1]:
        assert (df.dtypes, set(collect_rows(df, *extra_columns))) == (
            stage_dfs[0].dtypes,
            {tuple(extra_columns)},
        )

    _, filtered, line_deduped, doc_deduped, mixed = (
        collect_rows(df, "doc_id", "text", "n_chars") for df in stage_dfs[:-1]
    )
    model = train_classifier(
        stage_dfs[0], read_training_labels(spark, str(tmp_path), "quality")
    )
    empty_doc_ids = (
        (93, 94)
        if 1 / (1 + math.exp(model.bias[0] - model.bias[1])) >= MIN_QUALITY
        else ()
    )
    ids_by_stage = [
        {row[0] for row in stage_rows}
        for stage_rows in (filtered, line_deduped, doc_deduped)
    ]
    assert ids_by_stage == [
        {*range(60), *extra_ids, *empty_doc_ids, None}
        for extra_ids in ((90, 91, 92), (91, 92), (92,))
    ]
    assert [doc_id for doc_id, text, _ in line_deduped if footer in text] == [0]
    assert all(n_chars == len(text) for _, text, n_chars in line_deduped)
    assert Counter(mixed) <= Counter(doc_deduped * 2) and len(mixed) > len(doc_deduped)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    encoded = stage_dfs[-1].toArrow()
    expected = sorted(
        tokenizer.encode(text, add_special_tokens=False).ids for _, text, _ in mixed
    )
    assert (
        sorted(
            token_ids.tolist() for token_ids in unpack_token_ids(encoded["token_ids"])
        )
        == expected
    )


def test_near_duplicates_are_fully_removed_before_mixing(spark, tmp_path, monkeypatch):
    """Twelve eight-line documents each have three near-duplicates. Without labels, the classifier keeps everything."""
    rng, stage_inputs = random.Random(3), {}
    originals = [[random_text(rng, 40) for _ in range(8)] for _ in range(12)]
    texts = ["\n".join(lines) for lines in originals]
    texts += ["\n".join([*lines, random_text(rng, 6)]) for lines in originals]
    texts += [
        "\n".join([*lines[:3], f"changed {lines[3]}", *lines[4:]])
        for lines in originals
    ]
    texts += [f"moreover {' '.join(lines)}" for lines in originals]
    rows = [
        (doc_id, text, "en", "web", None)
        for doc_id, text in enumerate([*texts, None, ""])
    ]
    store(create_df(spark, SCHEMA, rows), f"{tmp_path}/documents.parquet")
    store(
        create_df(spark, "doc_id long, quality int", []), f"{tmp_path}/labels.parquet"
    )

    def spy_on_stage(name: str, stage):
        return name, lambda *args: stage_inputs.update(
            {name: dict(collect_rows(args[1], "doc_id", "text"))}
        ) or stage(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    assert set(collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == {
        (doc_id,) for doc_id in range(12)
    }
    assert set(stage_inputs["mixing"]) == {*range(12), 48, 49}
    empty_texts = [
        (stage_inputs[name][48], stage_inputs[name][49])
        for name in ("line_dedup", "near_duplicates", "mixing")
    ]
    assert empty_texts == [(None, ""), ("", ""), ("", "")]


def test_quality_threshold_is_inclusive(spark, tmp_path, monkeypatch):
    score = when(col("doc_id") == 0, MIN_QUALITY).otherwise(
        math.nextafter(MIN_QUALITY, 0)
    )
    monkeypatch.setattr(
        corpus_pipeline, "classify", lambda docs, model: docs.withColumn("score", score)
    )
    store(
        create_df(spark, "doc_id long, quality int", []), f"{tmp_path}/labels.parquet"
    )
    docs = create_df(
        spark, SCHEMA, [(doc_id, "text", None, None, None) for doc_id in range(2)]
    )
    assert collect_rows(
        corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)), "doc_id"
    ) == [(0,)]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    store(create_df(spark, SCHEMA, []), f"{tmp_path}/documents.parquet")
    store(
        create_df(spark, "doc_id long, quality int", []), f"{tmp_path}/labels.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens.columns, tokens.count()) == (["doc_id", "n_tokens", "token_ids"], 0)
