"""Cross-document line deduplication using a sharded minimal perfect hash index of line hashes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from liftwatch.llm.key_filter import bloom_filtered_join
from liftwatch.llm.perfect_hash import PerfectHash
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import Shared, with_computed_columns, map_slices
from liftwatch.llm.words import (
    to_list,
    counts_to_offsets,
    counts_to_segment_ids,
    segment_sums,
)
from liftwatch.operators.joins import join_lookup_table
from liftwatch.settings import BROADCAST_BYTES
from liftwatch.sources.storage import releases_work_tables

_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"
# Names and dtypes of the arrays serialized in each index shard.
_SHARD_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}


@releases_work_tables
def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 10,
    min_docs: int = 2,
    shard_lines: int = 65_536,
    lane_probes: int = 1 << 20,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_docs`` documents, keeping them only in the lowest ``doc_id``.

    Texts are split on line feeds. Lines are compared by a 128-bit hash of a normalized key: the line with
    ASCII whitespace trimmed and A-Z lowercased. Lines with keys shorter than ``min_chars`` are always kept.

    Only hashes are aggregated, with map-side combining. Duplicate hashes are partitioned into shards of
    about ``shard_lines`` entries, in which a minimal perfect hash indexes arrays of fingerprints, document
    counts and lowest document ids (about 20 bytes per line). If the measured index size is within the
    broadcast threshold, it is broadcast and no text is shuffled. Otherwise line hashes are shuffled to their
    shards to look up which lines to drop, with one shard replica per ``lane_probes`` probes. Even then,
    unchanged texts avoid the shuffle as long as `bloom_filtered_join` can filter them out.

    Returns all columns, with ``text`` holding the remaining lines, and adds or replaces ``n_lines`` (the
    original count) and ``n_dropped``. Null and empty texts count as one empty line, and lines and texts may
    be of any length. The document with the lowest id keeps every occurrence of the line, as do duplicates of
    its row, since rows sharing an id are one document. Rows with a null id aren't counted and keep all their
    lines. Empty input produces empty output.
    """
    if min_docs < 2:
        raise ValueError("A repeated line is in at least 2 documents")
    by_hash = _hash_lines(docs, min_chars).groupBy("high", "low")
    line_counts = materialize(
        by_hash.agg(
            count_distinct("doc_id").alias("count"), F.min("doc_id").alias("owner")
        )
    )
    n_duplicates, n_singletons = line_counts.agg(
        count_if(col("count") > 1), count_if(col("count") == 1)
    ).first()
    n_shards = max(1, math.ceil(n_duplicates / shard_lines))
    schema = ", ".join(
        [
            "shard long, n_probes long, n_bytes long",
            *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES),
        ]
    )
    duplicates = line_counts.filter(col("count") > 1).withColumn(
        "shard", _shard_id(n_shards)
    )
    index = materialize(duplicates.groupBy("shard").applyInArrow(_build_shard, schema))

    if (index.agg(F.sum("n_bytes")).first()[0] or 0) <= BROADCAST_BYTES.of(
        docs.sparkSession
    ):
        return _dedup_with_local_index(docs, index, n_shards, min_chars, min_docs)
    index = index.withColumn(
        "n_lanes", ceil((col("n_probes") + n_singletons / n_shards) / lane_probes)
    )
    return _dedup_with_partitioned_index(docs, index, n_shards, min_chars, min_docs)


@dataclass(frozen=True)
class HashedLines:
    """The lines of a batch. ``places`` indexes those eligible for dedup, aligned with ``hashes`` and ``doc_ids``."""

    texts: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_chars: int) -> HashedLines:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        offsets = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
        doc_ids = (
            batch["doc_id"]
            .cast(pa.int64())
            .take(counts_to_segment_ids(np.diff(offsets)))
        )
        indices = np.flatnonzero(
            pc.and_(
                pc.greater_equal(pc.utf8_length(keys), min_chars), doc_ids.is_valid()
            )
        )
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_list(keys.take(indices).cast(pa.binary())))
        )
        hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        return cls(
            lines.values, offsets, indices, hashes, doc_ids.take(indices).to_numpy()
        )

    def without(self, is_duplicate: np.ndarray) -> list:
        """Drop the flagged eligible lines and return the texts, original line counts and dropped line counts."""
        keep_mask = np.ones(len(self.texts), bool)
        keep_mask[self.places[is_duplicate]] = False
        kept_lines = pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[self.offsets], self.texts.filter(keep_mask)
        )
        return [
            pc.binary_join(kept_lines, "\n"),
            np.diff(self.offsets),
            segment_sums(~keep_mask, self.offsets),
        ]


class IndexShard:
    """A deserialized index shard. Fingerprints reject unindexed lines that hash to an occupied slot."""

    def __init__(self, row: Mapping[str, bytes]):
        level_sizes, bits, self._fingerprints, self._counts, self._owners = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        self._hash = PerfectHash(level_sizes, bits)

    def is_copy(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        slots = self._hash.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_docs)
            & (self._owners[slots] != doc_ids)
        )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        lines = HashedLines.of(batch, min_chars)
        return [lines.doc_ids, *lines.hashes.view(np.int64).T]

    return map_slices(
        docs.select("doc_id", "text"), "doc_id long, high long, low long", hash_batch
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards))


def _hashes_to_numpy(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _hashes_to_numpy(lines)
    counts = lines["count"].to_numpy()
    perfect_hash = PerfectHash.of(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    line_arrays = (
        hashes[:, 1],
        np.minimum(counts, np.iinfo(np.uint32).max),
        lines["owner"].to_numpy(),
    )
    arrays = [
        perfect_hash.level_sizes,
        perfect_hash.bits,
        *(values[slot_order] for values in line_arrays),
    ]
    serialized = {
        name: values.astype(dtype).tobytes()
        for (name, dtype), values in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    stats = {"n_probes": counts.sum(), "n_bytes": sum(map(len, serialized.values()))}
    return pa.Table.from_pylist(
        [{"shard": lines["shard"][0].as_py(), **stats, **serialized}]
    )


def _dedup_with_local_index(
    docs: DataFrame, index: DataFrame, n_shards: int, min_chars: int, min_docs: int
) -> DataFrame:
    shards = Shared(
        docs.sparkSession,
        {row["shard"]: IndexShard(row) for row in index.toArrow().to_pylist()},
    )

    def dedup_batch(batch: pa.RecordBatch) -> list:
        lines = HashedLines.of(batch, min_chars)
        shard_ids = lines.hashes[:, 0].view(np.int64) % n_shards
        is_duplicate = np.zeros(len(shard_ids), bool)
        for shard_id, shard in shards.value.items():
            in_shard = shard_ids == shard_id
            is_duplicate[in_shard] = shard.is_copy(
                lines.hashes[in_shard], lines.doc_ids[in_shard], min_docs
            )
        return lines.without(is_duplicate)

    return with_computed_columns(
        docs, _RESULT_SCHEMA, dedup_batch, reads=("text", "doc_id")
    )


def _dedup_with_partitioned_index(
    docs: DataFrame, index: DataFrame, n_shards: int, min_chars: int, min_docs: int
) -> DataFrame:
    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_duplicate = IndexShard(shard.to_pylist()[0]).is_copy(
            _hashes_to_numpy(probes), probes["doc_id"].to_numpy(), min_docs
        )
        return probes.select(["doc_id", "low"]).filter(is_duplicate)

    def dedup_batch(batch: pa.RecordBatch) -> list:
        lines = HashedLines.of(batch, min_chars)
        duplicate_doc_ids = batch["doc_id"].take(
            pc.list_parent_indices(batch[duplicates_col])
        )
        keys_to_drop = set(
            zip(to_list(duplicate_doc_ids), to_list(batch[duplicates_col].flatten()))
        )
        line_keys = zip(
            lines.doc_ids.tolist(), lines.hashes[:, 1].view(np.int64).tolist()
        )
        return lines.without(
            np.fromiter((key in keys_to_drop for key in line_keys), bool)
        )

    probes = (
        _hash_lines(docs, min_chars).distinct().withColumn("shard", _shard_id(n_shards))
    )
    probes = join_lookup_table(
        probes, index.select("shard", "n_lanes"), ["shard"], "inner"
    )
    salted_probes = probes.withColumn(
        "lane", pmod(xxhash64("doc_id", "low"), "n_lanes")
    ).groupBy("shard", "lane")
    salts = explode(sequence(lit(0), col("n_lanes") - 1))
    replicas = index.select(
        salts.alias("lane"),
        *(col(name).alias(name) for name in ("shard", *_SHARD_ARRAY_DTYPES)),
    )
    duplicates = salted_probes.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        probe_shard, "doc_id long, low long"
    )
    # Make the name longer than every input column name to avoid a collision.
    duplicates_col = "copies".ljust(max(map(len, docs.columns)) + 1, "_")
    duplicates_by_doc = materialize(
        duplicates.groupBy("doc_id").agg(collect_list("low").alias(duplicates_col))
    )
    packed = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    joined = bloom_filtered_join(packed, duplicates_by_doc, "doc_id").select(
        "row.*", duplicates_col
    )
    return with_computed_columns(
        joined, _RESULT_SCHEMA, dedup_batch, reads=("text", "doc_id", duplicates_col)
    ).drop(duplicates_col)
