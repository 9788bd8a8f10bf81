"""Jobs that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, octet_length, sha1, sha2, transform

from liftwatch.llm import bpe
from liftwatch.llm.conversation_repair import audit_conversations, repair_conversations
from liftwatch.llm.jaccard_join import jaccard_components
from liftwatch.llm.key_filter import bloom_filtered_join
from liftwatch.llm.labelled import is_held_out, read_training_labels
from liftwatch.llm.lexical_search import Bm25, search
from liftwatch.llm.licenses import scan_licenses
from liftwatch.llm.line_dedup import dedup_lines
from liftwatch.llm.mixing import plan_mix
from liftwatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from liftwatch.llm.subword_classifier import classify, train_classifier
from liftwatch.llm.tables import read_corpus_table
from liftwatch.llm.tool_calls import format_conversations
from liftwatch.llm.top_k import is_finite_vector, top_k
from liftwatch.llm.toxicity import learn_lexicon, score_toxicity
from liftwatch.llm.turn_grammar import DELETE
from liftwatch.llm.warc import read_warc, resolve_revisits, write_warc
from liftwatch.sources.storage import (
    resolve_output_folder,
    read_file,
    releases_work_tables,
    store,
)

# Training mix: weights cycle over sources in name order, with a 1.5x corpus budget and at most two passes per source.
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_passes": 2}
# Dropping a good document costs more than keeping a poor one, so the quality threshold is below 0.5.
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# Embeddings are quantized to multiples of 1/1024 for search, which makes scores exact and ties well defined.
EMBEDDING_SCALE = 1024
TOKENIZER = "word_bpe_49k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "shard_blocks",
    )


def chat_records(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "conversations",
    tools_path: str | None = None,
) -> DataFrame:
    """Format each conversation in a message table as canonical JSON, with tool calls linked, ordered and validated.

    ``tools_path`` points to a JSON file that maps each tool name to the JSON Schema of its arguments.
    """
    tools = json.loads(read_file(spark, tools_path)) if tools_path else {}
    return format_conversations(read_corpus_table(spark, data_dir, table), tools)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    finite_embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * EMBEDDING_SCALE)
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split."""
    docs = _read_document_texts(spark, data_dir)
    lexicon = learn_lexicon(docs, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, lexicon), MIN_TOXICITY)


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, filter flags and likelihood ratio against high-quality training data."""
    docs = _read_document_texts(spark, data_dir)
    trusted_ids = (
        read_training_labels(spark, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    log_ratios = fit_log_ratios(
        bloom_filtered_join(docs, trusted_ids, "doc_id", "left_semi"), docs
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def repository_licenses(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "files",
    templates_path: str | None = None,
) -> DataFrame:
    """Detect the declared or inherited license of each file in a table of ``repository``, ``path`` and ``text``.

    ``templates_path`` points to a Parquet table of ``license`` and ``text`` that replaces the built-in templates.
    """
    templates = spark.read.parquet(templates_path) if templates_path else None
    return scan_licenses(read_corpus_table(spark, data_dir, table), templates)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a classifier fitted on the training split."""
    docs = _read_document_texts(spark, data_dir)
    model = train_classifier(docs, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(classify(docs, model), MIN_QUALITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard_components(
        _read_document_texts(spark, data_dir),
        shingle_words=4,
        threshold=0.85,
        count_links=False,
    )


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a digest of its remaining text."""
    deduped = dedup_lines(_read_document_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        _read_document_texts(spark, data_dir),
        resolve_tokenizer_file(tokenizer_dir),
        with_decoded=True,
    )
    digests = (
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, as candidates for contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return search(
        items,
        _read_document_texts(spark, data_dir),
        k=10,
        ranking=Bm25(k1_tenths=8, b_percent=75),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    edits = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    return edits.filter(col("edit") != DELETE).select(
        "conv_id", "position", "role", "text"
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations, along with the cost, edits and digest of its repair."""
    return audit_conversations(read_corpus_table(spark, data_dir, "conversations"))


@releases_work_tables
def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC archives, then read them back and return each page's size and digest."""
    folder = resolve_output_folder(spark, output_dir, "warc")
    store(
        write_warc(read_corpus_table(spark, data_dir, "pages"), f"{folder}/archives"),
        f"{folder}/index.parquet",
    )
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    pages = resolve_revisits(read_warc(spark, f"{folder}/archives"), **payload_cols)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
