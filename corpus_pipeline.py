"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's full
output and materializes its result to shared storage, so losing an executor never recomputes an earlier stage.

Every stage processes texts of any length without truncation and returns no rows for empty input. Until the
encoding stage, extra columns pass through unchanged, regardless of their names or null values.

Unlike the operators, the pipeline is an application and configures its session: see `_set_arrow_batch_size`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct

from liftwatch.llm import bpe
from liftwatch.llm.jaccard_join import drop_near_duplicates
from liftwatch.llm.labelled import read_training_labels
from liftwatch.llm.line_dedup import dedup_lines
from liftwatch.llm.mixing import mix_documents
from liftwatch.llm.queries import MIN_QUALITY, MIX, resolve_tokenizer_file
from liftwatch.llm.subword_classifier import classify, train_classifier
from liftwatch.llm.tables import read_corpus_table, materialize
from liftwatch.session import SMALL_ARROW_BATCH_CONFIG, create_job_session
from liftwatch.sources.storage import releases_work_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels. Without labels, all are kept.

    The score threshold is inclusive. Duplicate rows get the same prediction, as do all null and empty texts.
    """
    _set_arrow_batch_size(spark)
    model = train_classifier(docs, read_training_labels(spark, sf_dir, "quality"))
    scored = classify(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(scored.filter(col("score") >= MIN_QUALITY), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that also occur in a document with a smaller id, then drop documents that shrank by 80% or more.

    Those documents are duplicates with too little text left for the next stage to detect. ``n_chars`` is recomputed.
    Null texts are kept as empty strings, rows with a null id keep all lines, and duplicate rows count as one document.
    """
    _set_arrow_batch_size(spark)
    deduped = dedup_lines(
        _pack_extra_columns(docs).withColumn("n_bytes", octet_length("text"))
    )
    has_enough_text = (octet_length("text") > col("n_bytes") / 5) & col("text").rlike(
        r"[^\x20\x09-\x0D]"
    )
    filtered = _unpack_extra_columns(
        deduped.filter((col("n_dropped") == 0) | has_enough_text), docs
    )
    return filtered.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null or empty texts and rows with a null id are never clustered and are kept, as are duplicates of a kept row.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share of the mix.

    Null is treated as a separate source. Null and empty texts have no words and are dropped. Duplicate rows all count.
    """
    return mix_documents(docs, **MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of packed token ids per input row, including duplicates. Null and empty texts have no tokens."""
    _set_arrow_batch_size(spark)
    return bpe.encode(docs, resolve_tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return _run_first_stages(len(STAGES), spark, sf_dir)


@releases_work_tables
def _run_first_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and materialize the first ``n_stages`` stages. Each work table is released once the next is written."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    return materialize(
        stage(spark, _run_first_stages(n_stages - 1, spark, sf_dir), sf_dir)
    )


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Default to small Arrow batches in sessions not created by `create_job_session`.

    The setting is not restored, because a stage's result is evaluated lazily after the stage returns.
    """
    for key, value in SMALL_ARROW_BATCH_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the extra columns into a struct to avoid name collisions with an operator's output columns."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in like.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    options = parser.parse_args()
    run(create_job_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
