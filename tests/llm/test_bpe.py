"""BPE tests that use the tokenizers library on unsplit text as the reference. The edge-case texts are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from liftwatch.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"ab A\n'!1Σİ井\u00a0\u0301\u0323\u1100\u1161\U0001f600",
    "'s",
    "'re",
    "ing",
    "the",
    "<|endoftext|>",
    "<|",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(
        st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 301])
    ),
    max_size=25,
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load(name: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150, derandomize=True)
@given(FRAGMENT_RUNS, st.sampled_from([7, 50, 400]))
@example([("a", 2001)], 50)
@example([("a", 1), ("\u0301", 900), ("\u0323", 1)], 50)
@example([("<|endoftext|>", 99)], 50)
def test_merged_leaves_match_whole_text_encoding(name, runs, leaf_bytes):
    codec, tokenizer = load(name)
    text = "".join(fragment * repeats for fragment, repeats in runs)
    leaves = bpe.split_into_leaves(text, leaf_bytes)
    root = bpe.merge_leaves(
        [bpe.EncodedSpan(*leaf) for leaf in zip(leaves, codec.ids_of(leaves))], codec
    )
    assert root.text == text
    assert root.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_merging_spans_without_whitespace_reencodes_only_a_small_window(monkeypatch):
    codec, _ = load(TOKENIZER_FILES[0])
    halves = bpe.split_into_leaves(
        random_text(random.Random(1), 5000).replace(" ", ""), 15_000
    )
    left, right = (bpe.EncodedSpan(*leaf) for leaf in zip(halves, codec.ids_of(halves)))
    windows, original_ids_of = [], codec.ids_of
    monkeypatch.setattr(
        codec, "ids_of", lambda texts: windows.extend(texts) or original_ids_of(texts)
    )
    bpe.merge_spans(left, right, codec)
    assert max(map(len, windows)) <= 256


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng, (_, tokenizer) = random.Random(2), load(name)
    long_text = random_text(rng, 40_000)
    mixed = "".join(rng.choices(TEXT_FRAGMENTS, k=3000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x<|endoftext|>y", long_text]),
        (20, mixed),
        (20, mixed),
        (20, mixed[1:]),
        (None, mixed),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("x") for name in ("token_ids", "leaf", "count", "digest")}
    )
    encoded = bpe.encode(docs, tokenizer_path(name), leaf_bytes=2000, with_decoded=True)
    result = bpe.decode(
        encoded.withColumn("in_same_pass", col("decoded")), tokenizer_path(name)
    ).toArrow()

    ids = [
        doc_tokens.tolist() for doc_tokens in bpe.unpack_token_ids(result["token_ids"])
    ]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sorted(zip(result["doc_id"].to_pylist(), ids), key=str) == sorted(
        expected, key=str
    )
    assert result["n_tokens"].to_pylist() == [len(doc_tokens) for doc_tokens in ids]
    decoded = [
        tokenizer.decode(doc_tokens, skip_special_tokens=False) for doc_tokens in ids
    ]
    assert (
        result["decoded"].to_pylist() == result["in_same_pass"].to_pylist() == decoded
    )
    if name.startswith("byte"):
        assert sorted(decoded) == sorted(text or "" for _, text in rows)


def test_codec_ignores_truncation_and_padding_config():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    assert [
        len(ids) for ids in bpe.Codec(tokenizer.to_str()).ids_of(["a b c d e", ""])
    ] == [5, 0]


def test_handles_empty_input_and_null_token_ids(spark):
    assert (
        empty_df := bpe.encode(documents(spark, []), tokenizer_path(TOKENIZER_FILES[0]))
    ).count() == 0
    assert bpe.decode(empty_df, tokenizer_path(TOKENIZER_FILES[0])).count() == 0
    assert (
        bpe.decode(
            spark.sql("SELECT binary(NULL) AS token_ids"),
            tokenizer_path(TOKENIZER_FILES[0]),
        )
        .first()
        .decoded
        == ""
    )
