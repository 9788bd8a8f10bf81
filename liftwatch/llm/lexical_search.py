"""Ranked lexical search: integer BM25 scores for all item-document pairs, using blocked dense matrix multiplication."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    xxhash64,
)

from liftwatch.llm.score_tiles import SparseMatrix, ItemTile, TopKAccumulator
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import Shared, map_batches, map_slices
from liftwatch.llm.words import TokenizedTexts, to_list, counts_to_offsets
from liftwatch.sources.storage import releases_work_tables

# Byte translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Each round multiplies the documents seen by this factor, so about factor * k of them beat an item's top-k threshold.
ROUND_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 in tenths and b in hundredths, so that ties are well defined."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 can't be negative, and b must lie between 0 and 1")

    def rarities(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequencies, in thousandths."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length normalisation factors, in hundredths. Uses Python integers to avoid 64-bit overflow."""
        return (
            100
            - self.b_percent
            + self.b_percent * n_docs * lengths.astype(object) // n_terms
        ).astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class TilingConfig:
    """Broadcast size limits for an item block and a vocabulary, in bytes of terms, and the tile dimensions.

    ``first_wave`` is the approximate number of term count files searched before any top-k threshold is known.
    """

    block_bytes: int = 16 << 20
    vocabulary_bytes: int = 32 << 20
    items: int = 256
    terms: int = 2048
    docs: int = 256
    first_wave: int = 64


@dataclass(frozen=True)
class _CorpusTermCounts:
    """Per-document counts of a vocabulary's terms (``docs``), with corpus-wide statistics."""

    vocabulary: pa.Array
    docs: DataFrame
    holders: np.ndarray
    n_docs: int
    n_terms: int


@releases_work_tables
def search(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    *,
    ranking: Bm25 = Bm25(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each item, given as ``item_id`` and ``text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each term is
    weighted by its frequency in the item. Corpus statistics cover every document with at least one term.

    Document text is never shuffled. One pass reduces the documents to their counts of the items' terms. For each
    block of items, a pass over those counts multiplies tiles of item weights by tiles of document impacts,
    and each task emits at most its local top ``k`` per item. The pass runs in rounds of increasing size, and a
    document must beat the k-th best hit of earlier rounds, so the shuffle grows only logarithmically with the corpus.
    The texts are rescanned only if the items' vocabulary is too large for a single broadcast. ``tiling``
    affects performance, never the result.

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties go to the smaller ``doc_id``.
    Null and empty texts have no terms, and long texts are not truncated. ``docs`` is not deduplicated,
    but rows with a null id are dropped. Distinct texts sharing an ``item_id``, even a null one, are
    combined into one item. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, *vars(tiling).values()) < 1:
        raise ValueError("k and all sizes must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    item_terms = materialize(_count_item_terms(items))
    n_blocks = max(1, math.ceil(_estimate_term_bytes(item_terms) / tiling.block_bytes))
    item_terms = item_terms.withColumn(
        "block", pmod(xxhash64("item_id"), lit(n_blocks))
    )
    groups = _group_blocks_by_size(item_terms, range(n_blocks), tiling.vocabulary_bytes)
    return reduce(
        DataFrame.union,
        (
            _search_blocks(item_terms, blocks, texts, k, ranking, tiling)
            for blocks in groups
        ),
    )


def extract_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text. Bytewise translation is safe, as multi-byte UTF-8 characters contain no ASCII bytes."""
    texts = pa.concat_arrays([texts.fill_null("")])
    _, offsets, content = texts.buffers()
    normalized = pa.py_buffer(content.to_pybytes().translate(_TERM_BYTE_TABLE))
    return TokenizedTexts.of(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )


def _build_count_matrix(
    n_rows: int, rows: np.ndarray, terms: np.ndarray
) -> SparseMatrix:
    cells, counts = np.unique(rows << 32 | terms, return_counts=True)
    return SparseMatrix(n_rows, *np.divmod(cells, 1 << 32), counts)


def _count_item_terms(items: DataFrame) -> DataFrame:
    def count_batch_terms(batch: pa.RecordBatch) -> list:
        tokens = extract_terms(batch["text"])
        counts = _build_count_matrix(len(batch), tokens.owners, tokens.codes)
        return [
            batch["item_id"].take(counts.rows),
            tokens.vocabulary.take(counts.terms),
            counts.values,
        ]

    texts = items.select("item_id", "text").distinct()
    schema = texts.select(
        "item_id", col("text").alias("term"), lit(0).cast("long").alias("repeats")
    ).schema
    return (
        map_slices(texts, schema, count_batch_terms)
        .groupBy("item_id", "term")
        .agg(F.sum("repeats").alias("repeats"))
    )


def _estimate_term_bytes(terms: DataFrame) -> int:
    return terms.agg(F.sum(octet_length("term") + 32)).first()[0] or 0


def _vocabulary(asked: DataFrame, blocks: range) -> DataFrame:
    return (
        asked.filter(col("block").between(blocks[0], blocks[-1]))
        .select("term")
        .distinct()
    )


def _group_blocks_by_size(
    asked: DataFrame, blocks: range, max_bytes: int
) -> Iterator[range]:
    """Bisect the blocks until each group's vocabulary fits. A single block's is already bounded by the block size."""
    if (
        len(blocks) == 1
        or _estimate_term_bytes(_vocabulary(asked, blocks)) <= max_bytes
    ):
        yield blocks
        return
    for half in (blocks[: len(blocks) // 2], blocks[len(blocks) // 2 :]):
        yield from _group_blocks_by_size(asked, half, max_bytes)


@releases_work_tables
def _search_blocks(
    asked: DataFrame,
    blocks: range,
    texts: DataFrame,
    k: int,
    ranking: Bm25,
    tiling: TilingConfig,
) -> DataFrame:
    corpus = _count_corpus_terms(
        texts, _vocabulary(asked, blocks).toArrow()["term"].combine_chunks()
    )
    hits = (
        _search_block(asked.filter(col("block") == block), corpus, k, ranking, tiling)
        for block in blocks
    )
    return reduce(DataFrame.union, hits)


def _count_corpus_terms(texts: DataFrame, vocabulary: pa.Array) -> _CorpusTermCounts:
    docs = materialize(_count_terms(texts, vocabulary))
    docs_per_term = (
        docs.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return _CorpusTermCounts(
        vocabulary, docs, doc_freqs, *docs.agg(count("*"), F.sum("length")).first()
    )


def _search_block(
    asked: DataFrame,
    corpus: _CorpusTermCounts,
    k: int,
    ranking: Bm25,
    tiling: TilingConfig,
) -> DataFrame:
    block = asked.toArrow()
    n_docs = corpus.n_docs
    n_terms = corpus.n_terms
    items = block["item_id"].combine_chunks().dictionary_encode("encode")
    codes = pc.index_in(block["term"], corpus.vocabulary).to_numpy()
    weights = block["repeats"].to_numpy() * ranking.rarities(
        corpus.holders[codes], n_docs
    )
    tiles = _build_item_tiles(
        SparseMatrix(len(items.dictionary), items.indices.to_numpy(), codes, weights),
        tiling,
    )
    shared_tiles = Shared(asked.sparkSession, (items.dictionary, tiles))

    def compute_local_top_k(
        thresholds: Shared, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        item_ids, item_tiles = shared_tiles.value
        acc = TopKAccumulator(thresholds.value, k)
        for doc_tile in (
            batch.slice(i, tiling.docs)
            for batch in batches
            for i in range(0, len(batch), tiling.docs)
        ):
            impacts = _compute_impacts(doc_tile, ranking, n_docs, n_terms)
            for first_item, item_tile in item_tiles.items():
                acc.offer(
                    first_item, item_tile.scores(impacts), doc_tile["doc_id"].to_numpy()
                )
        indices = acc.taken()
        hits = {
            "item_id": item_ids.take(indices[0]),
            "doc_id": acc.doc_ids[indices],
            "score": acc.scores[indices],
        }
        yield pa.record_batch(hits)

    schema = asked.select("item_id").schema.add("doc_id", "long").add("score", "long")
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    top_k = None
    for round_docs in _split_into_rounds(corpus.docs, tiling.first_wave):
        thresholds = Shared(asked.sparkSession, _bars(items.dictionary, top_k, k))
        hits = map_batches(
            round_docs.filter(size("terms") > 0),
            partial(compute_local_top_k, thresholds),
            schema,
        )
        hits = hits if top_k is None else hits.union(top_k.drop("rank"))
        top_k = materialize(
            hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
                col("rank") <= k
            )
        )
    return top_k


def _split_into_rounds(docs: DataFrame, first_round_files: int) -> list[DataFrame]:
    """Split a materialized table by file into rounds of increasing size, so that each file is opened only once."""
    n_files = len(docs.inputFiles())
    bounds = [0, first_round_files]
    if n_files <= first_round_files:
        return [docs]
    while bounds[-1] < n_files:
        bounds.append(bounds[-1] * ROUND_GROWTH_FACTOR)
    bucket = pmod(xxhash64("_metadata.file_name"), lit(n_files))
    return [
        docs.filter((bucket >= start) & (bucket < end))
        for start, end in pairwise(bounds)
    ]


def _bars(item_ids: pa.Array, top_k: DataFrame | None, k: int) -> np.ndarray:
    """Return each item's threshold: the score and doc id of its k-th best hit, or zeros if it has fewer than k."""
    thresholds = np.zeros((2, len(item_ids)), np.int64)
    if top_k is not None:
        kth = top_k.filter(col("rank") == k).toArrow()
        thresholds[:, pc.index_in(kth["item_id"], item_ids).to_numpy()] = (
            kth["score"].to_numpy(),
            kth["doc_id"].to_numpy(),
        )
    return thresholds


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""
    # Use a dict, since Arrow's lookup would rehash the whole vocabulary for every slice of text.
    term_codes = Shared(
        texts.sparkSession,
        {term: code for code, term in enumerate(to_list(vocabulary))},
    )

    def count_batch_terms(batch: pa.RecordBatch) -> list:
        tokens = extract_terms(batch["text"])
        codes = np.fromiter(
            map(term_codes.value.get, to_list(tokens.vocabulary), repeat(-1)), np.int64
        )[tokens.codes]
        counts = _build_count_matrix(
            len(batch), tokens.owners[codes >= 0], codes[codes >= 0]
        )
        offsets = counts_to_offsets(np.bincount(counts.rows, minlength=len(batch)))
        lists = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (counts.terms, counts.values)
        )
        return [batch["doc_id"], tokens.counts, *lists]

    return map_slices(
        texts,
        "doc_id long, length long, terms array<int>, counts array<int>",
        count_batch_terms,
    ).filter("length > 0")


def _build_item_tiles(
    weights: SparseMatrix, tiling: TilingConfig
) -> dict[int, ItemTile]:
    """Split the item weights into tiles, keyed by the index of each tile's first item."""
    tiles = {}
    for start in range(0, weights.n_rows, tiling.items):
        n_items = min(tiling.items, weights.n_rows - start)
        in_tile = (weights.rows >= start) & (weights.rows < start + n_items)
        entries = SparseMatrix(
            n_items,
            weights.rows[in_tile] - start,
            weights.terms[in_tile],
            weights.values[in_tile],
        )
        tiles[start] = ItemTile(entries, tiling.terms)
    return tiles


def _compute_impacts(
    batch: pa.RecordBatch, ranking: Bm25, n_docs: int, n_terms: int
) -> SparseMatrix:
    row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
    norms = ranking.norms(batch["length"].to_numpy(), n_docs, n_terms)
    impacts = ranking.impacts(
        batch["counts"].flatten().to_numpy().astype(np.int64), norms[row_indices]
    )
    return SparseMatrix(
        len(batch), row_indices, batch["terms"].flatten().to_numpy(), impacts
    )
