"""The toxic terms in these tests and their obfuscated spellings are synthetic."""

from __future__ import annotations

import math
import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from liftwatch.llm.lexicon import LENGTH_PRIOR, Lexicon, normalize_texts
from liftwatch.llm.toxicity import learn_lexicon, score_toxicity
from tests.building import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, random_text

LEXICON = Lexicon(
    {"silly": 1.0, "silly goose": 4.0, "toad*": 2.0},
    exceptions=["toadstool*", "silly putty"],
)


def test_normalization_removes_obfuscation_and_preserves_numbers_and_accents():
    texts = pa.array(
        [
            "T\u041e\u0410D ｔｏａｄ to\u200bad t04d $illy",
            "404, café... goose$$$",
            "-- ..",
            None,
        ]
    )
    assert normalize_texts(texts).to_pylist() == [
        "toad toad toad toad silly ",
        "404 café goose ",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("S1L1Y!", 1),
        ("silly silly", 2),
        ("you silly\n\tgoose", 4),
        ("unsilly sillyness atoad", 0),
        ("toady", 2),
        ("toadstools and Silly Putty", 0),
        ("silly putty, you silly toad", 3),
        ("sılly SİLLY s!||y", 3),
        ("t\u0336o\u0336a\u0336d\u0336", 2),
        ("you!s!lly!goose!", 4),
        ("sliiy siily lsilly s lly", 0),
    ],
)
def test_density_is_match_weight_divided_by_smoothed_length(text, weight):
    [density], _ = LEXICON.measure(pa.array([text]))
    assert density == weight / (len(text.split()) + LENGTH_PRIOR)


def test_phrase_matches_all_obfuscated_spellings():
    phrase = "silly little illiterate lily"
    spellings = [
        "".join(chars)
        for chars in product(*(f"{char}1" if char in "il" else char for char in phrase))
    ]
    _, terms = Lexicon({phrase: 1.0}).measure(pa.array(spellings))
    assert terms == [[phrase]] * 2**13


def test_obfuscated_text_scores_match_plain_text_reference(spark):
    rng = random.Random(2)
    vocabulary = "silly goose toad toady toadstool putty lily ill oil gone".split()
    lexicon = Lexicon(
        {**LEXICON.terms, "ill lily": 3.0, "oil": 0.5},
        [*LEXICON.exceptions, "gone ill lily oil"],
    )
    substitutions = {
        "a": "A4@\u0430",
        "e": "E3\u03b5",
        "i": "I1ı",
        "l": "L1",
        "o": "O0\u043e",
        "s": "S5ｓ",
        "t": "T7",
    }

    def obfuscate(word: str) -> str:
        chars = (
            rng.choice(char + substitutions.get(char, ""))
            + rng.choice(["", "", "\u200b"])
            for char in word[:-1]
        )
        return "".join([*chars, word[-1], rng.choice([" ", "\n", "! ", ", ", "-"])])

    def get_match_length(words: list[str], phrase: str) -> int:
        candidate = " ".join(words[: len(phrase.split())])
        return len(phrase.split()) * (
            candidate.startswith(phrase[:-1])
            if phrase.endswith("*")
            else candidate == phrase
        )

    def compute_expected_score(words: list[str]) -> float:
        total_weight = exception_end = 0
        for i in range(len(words)):
            exception_end = max(
                exception_end,
                *(
                    i + get_match_length(words[i:], phrase)
                    for phrase in lexicon.exceptions
                ),
            )
            length, weight = max(
                (get_match_length(words[i:], term), weight)
                for term, weight in lexicon.terms.items()
            )
            total_weight += weight * (i + length > exception_end)
        return 1 / (
            1 + math.exp(5 - 50 * math.sqrt(total_weight / (len(words) + LENGTH_PRIOR)))
        )

    texts = [rng.choices(vocabulary, k=rng.randrange(12)) for _ in range(2000)] + [
        "gone ill lily oil oil".split()
    ]
    scored = score_toxicity(
        documents(spark, enumerate("".join(map(obfuscate, words)) for words in texts)),
        lexicon,
    )
    expected = list(map(compute_expected_score, texts))
    assert [
        score for _, score in collect_rows(scored, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-12)


def test_scores_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "silly goose")] * 2,
        (8, "fine " * 500_000 + "toad"),
        (None, "silly goose"),
    ]
    scored = score_toxicity(
        documents(spark, rows).withColumns({"Score": lit("x"), "lang": lit("en")}),
        LEXICON,
    )
    assert scored.columns == ["doc_id", "text", "lang", "score", "density", "terms"]
    predictions = [
        (score >= 0.5, terms)
        for _, score, terms in collect_rows(scored, "doc_id", "score", "terms")
    ]
    toxic = (True, ["silly goose"])
    assert predictions == [
        *[(False, [])] * len(EDGE_CASE_TEXTS),
        toxic,
        toxic,
        (False, ["toad*"]),
        toxic,
    ]
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0


def test_learned_lexicon_includes_stems_and_exceptions_and_is_robust_to_near_duplicates(
    spark,
):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 50)} snorfl{random_text(rng, 1)} wazzit {random_text(rng, 30)}"
        for _ in range(150)
    ]
    toxic_texts += [f"{toxic_texts[0]} blameless bystander {i}" for i in range(200)]
    clean_texts = [random_text(rng, 80) for _ in range(600)] + [
        f"{random_text(rng, 80)} wazzit pie" for _ in range(3)
    ]
    labels = create_df(
        spark,
        "doc_id long, label int",
        enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
    )
    lexicon = learn_lexicon(
        documents(spark, enumerate(toxic_texts + clean_texts)), labels
    )
    assert "wazzit pie" in lexicon.exceptions
    assert {"wazzit", "snorfl*"} == {"wazzit", "snorfl*", "wazz*", "blameless"} & set(
        lexicon.terms
    )

    unseen_texts = [
        f"{random_text(rng, 40)} {words}"
        for words in ("SN0RFLZZZ snorflq", "w4zzit wazzit", "wazzit pie " * 3, "")
    ]
    assert (
        lexicon.scores(lexicon.measure(pa.array(unseen_texts))[0]) >= 0.5
    ).tolist() == [True, True, False, False]


def test_large_lexicon_retains_all_qualifying_terms(spark):
    rng = random.Random(3)
    toxic_terms = [
        "".join(letters) for letters in product("bcdfghjkmnpqrstvwxz", repeat=3)
    ]
    texts = [" ".join(rng.sample(toxic_terms, len(toxic_terms))) for _ in range(30)] + [
        random_text(rng, 900) for _ in range(400)
    ]
    labels = create_df(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < 30)) for doc_id in range(len(texts))],
    )
    assert (
        sorted(learn_lexicon(documents(spark, enumerate(texts)), labels).terms)
        == toxic_terms
    )


def test_scores_all_documents_as_non_toxic_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    lexicon = learn_lexicon(
        docs, create_df(spark, "doc_id long, label int", [(1, 1), (2, None)])
    )
    assert score_toxicity(docs, lexicon).filter("score < 0.01").count() == 2
