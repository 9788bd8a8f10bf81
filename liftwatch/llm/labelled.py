"""Train/holdout splits and size-limited training samples of labelled documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from liftwatch.llm.tables import read_corpus_table, materialize

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold (one fifth) reserved for evaluation. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (aliased to ``label``) for documents outside the holdout fold."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return select_training_labels(
        read_corpus_table(spark, data_dir, "labels"), label_col
    )


@dataclass(frozen=True)
class LabelledSample:
    """Sampled rows (``draw``, ``label``, ``text``) and the per-class document counts before sampling."""

    rows: DataFrame
    n_negative: int
    n_positive: int

    def prior_shift(self, n_negative: int, n_positive: int) -> float:
        """Return the log-odds offset that corrects a model trained on these class counts to the population prior."""
        return math.log(
            (self.n_positive + 1)
            * (n_negative + 1)
            / ((self.n_negative + 1) * (n_positive + 1))
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Sample up to ``max_rows`` labelled documents and ``max_bytes`` of text, capping each class at half of both.

    Sampling uses a hash of the document id, so it is deterministic across retries and reruns. Labels other
    than 0 and 1, and ids with conflicting labels, are ignored. Duplicate rows count once.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    population = materialize(
        label_ranges.filter("label = highest").withColumn(
            "draw", xxhash64(lit(seed), "doc_id")
        )
    )
    negative, positive = (
        population.filter(col("label") == c).orderBy("draw").limit(max_rows // 2)
        for c in (0, 1)
    )

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sampled = texts.filter(octet_length("text") <= max_bytes // 2).join(
        broadcast(negative.union(positive)), "doc_id"
    )
    deduplicated = materialize(
        sampled.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    sizes = deduplicated.select(
        "draw", "label", octet_length("text").alias("size")
    ).withColumn("so_far", cumulative_bytes)
    within_budget = broadcast(
        sizes.filter(col("so_far") <= max_bytes // 2).select("draw")
    )
    class_counts = population.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    return LabelledSample(
        deduplicated.join(within_budget, "draw", "left_semi"), *class_counts
    )
