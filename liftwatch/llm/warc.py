"""Read and write web pages as WARC archives with per-record compression and an embedded dictionary."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwatch.llm import warc_format
from liftwatch.llm.key_filter import bloom_filtered_join
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import SLICE_BYTES, map_batches
from liftwatch.llm.warc_format import RESPONSE, REVISIT
from liftwatch.operators.joins import salted_join
from liftwatch.settings import get_shuffle_partitions
from liftwatch.sources.byte_files import locate
from liftwatch.sources.storage import (
    resolve_uri,
    list_table_files,
    make_folder,
    write_success_marker,
    releases_work_tables,
)

SUFFIX = ".warc.zst"
_INDEX_SCHEMA = "page_id long, url string, record_type string, archive string, offset long, length long"
_RECORD_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to_id string, payload binary"
_IO_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Archives roll over at ``archive_bytes``. Each archive's dictionary is trained on its first ``sample_bytes``."""

    archive_bytes: int = 256 << 20
    sample_bytes: int = 2 << 20
    dictionary_bytes: int = 110 << 10
    level: int = 3


@releases_work_tables
def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    packing: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a folder with no existing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest: the page with the largest id
    gets a response record, and the others get revisit records that refer to it. No pages are shuffled if
    the measured size of the duplicates table is small. Otherwise, only pages that pass a Bloom filter
    built from that table are shuffled.

    Each task streams its pages into its own archives. An archive starts with a skippable frame holding a
    dictionary trained on its records, unless there are too few to train one. Each record is a separate
    frame, which allows random access. Archives are renamed into place once complete, and a retried task
    writes the same file names. A success marker is written at the end.

    Returns an index of ``page_id``, ``url``, ``record_type``, ``archive``, ``offset`` and ``length``.
    Null html becomes an empty payload, payloads are never truncated, and a null URL becomes
    ``about:blank``. Pages with a null id are always responses, and duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    make_folder(spark, folder)
    if not _list_archives(spark, folder).isEmpty():
        raise FileExistsError(f"{folder} already holds archives")
    base_uri = resolve_uri(spark, folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        records = ((page, _serialize_record(page, date)) for page in rows)
        for file_index in count():
            if not (
                sample := _take_up_to_bytes(
                    records, packing.sample_bytes, lambda pair: len(pair[1])
                )
            ):
                return
            dictionary = warc_format.build_dictionary(
                [record for _, record in sample], packing.dictionary_bytes
            )
            archive = f"{base_uri}/part-{TaskContext.get().partitionId():05}-{file_index:03}{SUFFIX}"
            yield from _write_archive(
                archive, dictionary, chain(sample, records), len(sample), packing
            )

    index = materialize(
        _map_rows(
            _with_original_page(pages, min_revisit_bytes),
            write_partition,
            _INDEX_SCHEMA,
        )
    )
    write_success_marker(spark, folder)
    return index


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.warc.zst`` archives in a folder, using each archive's dictionary if present.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id`` and ``payload``, which
    is null for revisits (see `resolve_revisits`). A corrupt or truncated archive fails the job.
    """

    def read_partition(archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            file_system, path = locate(archive["path"])
            with io.BufferedReader(
                file_system.open_input_file(path), _IO_BUFFER_BYTES
            ) as file:
                yield from _parse_records(
                    io.BufferedReader(warc_format.FrameReader(file))
                )

    return _map_rows(
        _list_archives(spark, folder).repartition(get_shuffle_partitions(spark)),
        read_partition,
        _RECORD_SCHEMA,
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Like `read_warc`, but read and decompress only the records referenced by the given index rows."""

    def fetch_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_entries in groupby(entries, itemgetter("archive")):
            file_system, path = locate(archive)
            with file_system.open_input_file(path) as file:
                decompress = warc_format.read_dictionary(file).decompress
                for entry in archive_entries:
                    yield from _parse_records(
                        io.BytesIO(
                            decompress(file.read_at(entry["length"], entry["offset"]))
                        )
                    )

    locations = index.select("archive", "offset", "length").repartition("archive")
    return _map_rows(
        locations.sortWithinPartitions("archive", "offset"),
        fetch_partition,
        _RECORD_SCHEMA,
    )


@releases_work_tables
def resolve_revisits(records: DataFrame, **of_payload: Column) -> DataFrame:
    """Evaluate the named expressions on each record's ``payload``, using the referenced response for revisits.

    Defaults to the payload itself. Returns ``page_id``, ``url``, ``record_type``, the named columns and
    ``refers_to``, the page id of the referenced response. Values from a missing response are null.
    """
    of_payload, is_revisit = of_payload or {"payload": col("payload")}, col(
        "record_type"
    ).eqNullSafe(REVISIT)
    base_cols = ("page_id", "url", "record_type")
    exprs = (expr.alias(name) for name, expr in of_payload.items())
    projected = materialize(
        records.select(*base_cols, "record_id", "refers_to_id", *exprs)
    )
    revisits = projected.where(is_revisit).select(
        *base_cols, col("refers_to_id").alias("record_id")
    )
    referenced_ids = revisits.select("record_id").distinct()
    referenced = bloom_filtered_join(
        projected.where(~is_revisit), referenced_ids, "record_id", "left_semi"
    )
    responses = referenced.select(
        "record_id", *of_payload, col("page_id").alias("refers_to")
    )
    resolved = salted_join(
        revisits, responses.dropDuplicates(["record_id"]), ["record_id"], "left"
    ).drop("record_id")
    return (
        projected.where(~is_revisit)
        .select(*base_cols, *of_payload)
        .unionByName(resolved, allowMissingColumns=True)
    )


def _with_original_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each page's ``payload``, ``digest`` and ``record_type``, and the ``original`` page for duplicate payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    hashed = pages.select(col("page_id").cast("long"), "url", payload).withColumn(
        "digest", sha2("payload", 256)
    )
    is_dedup_candidate = col("page_id").isNotNull() & (
        octet_length("payload") >= min_bytes
    )
    by_payload = hashed.where(is_dedup_candidate).groupBy("digest")
    digest_counts = by_payload.agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("count")
    )
    duplicates = materialize(digest_counts.where(col("count") > 1))
    # Non-candidates get a null join key. Otherwise all empty pages could pass the Bloom filter and skew one task.
    keyed = hashed.withColumn("key", when(is_dedup_candidate, col("digest")))
    originals, counts = (
        duplicates.select(col("digest").alias("key"), name)
        for name in ("original", "count")
    )
    matched = bloom_filtered_join(keyed, originals, "key", counts=counts).drop("key")
    record_type = when(col("page_id") < col("original.page_id"), REVISIT).otherwise(
        RESPONSE
    )
    # Sort by hash so that retries write the same archives and each archive starts with a representative sample.
    return matched.withColumn("record_type", record_type).sortWithinPartitions(
        xxhash64("page_id"), "url", "digest"
    )


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{warc_format.percent_encode_url(page['url'])}#{page['page_id']}-{digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(page: Mapping, date: str) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.percent_encode_url(page["url"]),
        "WARC-Payload-Digest": warc_format.labelled_digest(page["payload"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = warc_format.build_http_header(len(page["payload"]))
    if page["record_type"] == RESPONSE:
        return warc_format.pack_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(page["original"], page["digest"]),
        "WARC-Refers-To-Target-URI": warc_format.percent_encode_url(
            page["original"]["url"]
        ),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return warc_format.pack_record({**fields, **revisit_fields}, http_header)


def _write_archive(
    archive: str,
    dictionary: zstandard.ZstdCompressionDict | None,
    records: Iterable[tuple[dict, bytes]],
    min_records: int,
    packing: ArchiveConfig,
) -> Iterator[dict]:
    """Write records until the archive is full, yielding an index entry for each."""
    file_system, path = locate(archive)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        packing.level, dictionary, write_checksum=True
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_IO_BUFFER_BYTES
    ) as file:
        offset = (
            0
            if dictionary is None
            else file.write(warc_format.pack_dictionary_frame(dictionary))
        )
        for n_records, (page, record) in enumerate(records, start=1):
            length = file.write(compressor.compress(record))
            yield {**page, "archive": archive, "offset": offset, "length": length}
            offset += length
            if offset >= packing.archive_bytes and n_records >= min_records:
                break
    file_system.move(temp_path, path)


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    return (
        list_table_files(spark, resolve_uri(spark, folder))
        .where(col("path").endswith(SUFFIX))
        .select("path")
    )


def _parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    for fields, block in warc_format.unpack_records(stream):
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "refers_to_id": fields.get("warc-refers-to"),
            "payload": (
                None
                if fields.get("warc-type") == REVISIT
                else warc_format.extract_payload(fields, block)
            ),
        }


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` and emit the results in size-bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(row for batch in batches for row in batch.to_pylist())
        while chunk := _take_up_to_bytes(
            output_rows, SLICE_BYTES, lambda row: 256 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return map_batches(df, map_partition, schema_ddl)


def _take_up_to_bytes(items: Iterator, n_bytes: int, size_of: Callable) -> list:
    """Consume items until their total size reaches ``n_bytes``, including the item that reaches the limit."""
    chunk = []
    for item in items:
        chunk.append(item)
        if (n_bytes := n_bytes - size_of(item)) <= 0:
            break
    return chunk
