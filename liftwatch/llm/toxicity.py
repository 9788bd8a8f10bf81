"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    log,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from liftwatch.llm.labelled import LabelledSample, sample_labelled_docs
from liftwatch.llm.lexicon import Lexicon, normalize_texts, logistic
from liftwatch.llm.shingles import hash_shingles
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import Shared, with_computed_columns, map_slices
from liftwatch.llm.words import TokenizedTexts, to_list
from liftwatch.sources.storage import releases_work_tables

STEM_LENGTHS = (4, 5, 6, 7)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the full text of each document against the lexicon, without a shuffle.

    Adds or replaces ``score`` (0 to 1), ``density`` and ``terms`` (the distinct matched terms). Scores
    depend only on the text, so duplicates score the same. Null and empty texts are treated as having no
    matches, and very long texts need proportionally more matches to reach the same score. Other columns
    pass through unchanged, and empty input returns an empty DataFrame.
    """
    shared_lexicon = Shared(docs.sparkSession, lexicon)

    def score_batch(batch: pa.RecordBatch) -> list:
        densities, terms = shared_lexicon.value.measure(batch["text"])
        return [shared_lexicon.value.scores(densities), densities, terms]

    return with_computed_columns(
        docs, "score double, density double, terms array<string>", score_batch
    )


@releases_work_tables
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 12_000,
    sample_bytes: int = 64 << 20,
    min_ratio: float = 20.0,
    min_evidence: float = 8.0,
    seed: int = 0,
) -> Lexicon:
    """Learn terms, exceptions and score calibration from ``labels``, which maps ``doc_id`` to a 0 or 1 ``label``.

    Trains on a sample of at most ``sample_rows`` labelled documents and ``sample_bytes`` of text. A word
    or stem becomes a term if it is at least ``min_ratio`` times as frequent in toxic documents as in clean
    ones, with a log-likelihood ratio of at least ``min_evidence``. Its weight is the log frequency ratio.
    A matched word, alone or with an adjacent word, becomes an exception if it occurs in at least two clean
    documents and no toxic ones. Both lists are bounded only by the sample size. If either class has no
    examples, the lexicon is empty and every text scores close to 0.
    """
    sample = sample_labelled_docs(docs, labels, sample_rows, sample_bytes, seed)
    counts = materialize(_count_terms_by_label(_deduplicate_examples(sample.rows)))
    n_toxic, n_clean = (
        counts.filter(~col("term").endswith("*"))
        .agg(F.sum("toxic"), F.sum("clean"))
        .first()
    )
    if not n_toxic or not n_clean:
        return Lexicon({})

    def log_likelihood_term(count_col: str, class_total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (class_total / (n_toxic + n_clean))
        return zeroifnull(col(count_col) * log(try_divide(count_col, expected)))

    ratio = col("toxic") / (col("clean") + 1) * (n_clean / n_toxic)
    evidence = log_likelihood_term("toxic", n_toxic) + log_likelihood_term(
        "clean", n_clean
    )
    selected_terms = counts.filter((ratio >= min_ratio) & (evidence >= min_evidence))
    lexicon = Lexicon(dict(sorted(selected_terms.select("term", log(ratio)).collect())))
    return _calibrate_lexicon(
        replace(lexicon, exceptions=_find_exception_phrases(sample.rows, lexicon)),
        sample,
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash signature, so copies of a toxic text don't inflate its word counts."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        hashes, _, offsets = hash_shingles(batch["text"], 4)
        return [
            np.array(
                [
                    doc.min(initial=~np.uint64(0))
                    for doc in np.split(hashes, offsets[1:-1])
                ]
            ).view(np.int64)
        ]

    groups = with_computed_columns(
        examples, "signature long", compute_signatures
    ).groupBy("label", "signature")
    return groups.agg(min_by("text", "draw").alias("text"))


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Compute toxic and clean document frequencies per word, and sum them per stem.

    A stem's toxic count excludes its top word, so a single toxic word doesn't flag every word with that prefix.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(normalize_texts(batch["text"]))
        doc_indices, codes = np.divmod(
            pc.unique(words.owners << 32 | words.codes).to_numpy(), 1 << 32
        )
        labels = batch["label"].to_numpy()[doc_indices]
        return [
            words.vocabulary,
            *(
                np.bincount(codes[labels == c], minlength=len(words.vocabulary))
                for c in (1, 0)
            ),
        ]

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    by_word = (
        map_slices(examples, "word string, toxic long, clean long", count_batch)
        .groupBy("word")
        .agg(*sums)
    )
    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    )
    by_term = by_word.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    ).groupBy("term")
    toxic = F.sum("toxic") - when(col("term").endswith("*"), F.max("toxic")).otherwise(
        0
    )
    return by_term.agg(toxic.alias("toxic"), F.sum("clean").alias("clean"))


def _find_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    shared_lexicon = Shared(examples.sparkSession, lexicon)

    def extract_contexts(batch: pa.RecordBatch) -> list:
        phrases, labels = [], []
        for text, label in zip(
            to_list(normalize_texts(batch["text"])), to_list(batch["label"])
        ):
            doc_phrases = set()
            for start, end, _ in shared_lexicon.value.matches(text):
                end = text.find(" ", end - 1)
                before = text.rfind(" ", 0, max(start - 1, 0)) + 1
                after = max(end, text.find(" ", end + 1))
                doc_phrases |= {text[start:end], text[before:end], text[start:after]}
            phrases += doc_phrases
            labels += [label] * len(doc_phrases)
        return [phrases, labels]

    by_phrase = map_slices(
        examples, "phrase string, label int", extract_contexts
    ).groupBy("phrase")
    clean_df = by_phrase.agg(
        count("*").alias("held"), F.sum("label").alias("toxic")
    ).filter("held > 1 AND toxic = 0")
    return sorted(row.phrase for row in clean_df.collect())


def _calibrate_lexicon(lexicon: Lexicon, sample: LabelledSample) -> Lexicon:
    """Fit the logistic score curve by Newton's method. A small L2 penalty keeps it finite for separable classes."""
    scored = (
        score_toxicity(sample.rows, lexicon)
        .select("draw", "label", "density")
        .toArrow()
        .sort_by("draw")
    )
    labels = scored["label"].to_numpy()
    features = np.column_stack(
        [np.ones(len(labels)), np.sqrt(scored["density"].to_numpy())]
    )
    coefs = np.zeros(2)
    penalty = np.diag([1e-3, 5e-3])
    for _ in range(50):
        predicted = logistic(features @ coefs)
        hessian = features.T * (predicted * (1 - predicted)) @ features + penalty
        coefs -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + penalty @ coefs
        )
    return replace(
        lexicon,
        intercept=coefs[0] + sample.prior_shift(*np.bincount(labels)),
        slope=coefs[1],
    )
