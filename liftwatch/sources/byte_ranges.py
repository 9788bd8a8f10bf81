"""Executor-side readers for byte ranges of text files. A range is a file listing row with ``start`` and ``end``.

A line belongs to the range that contains the preceding line feed, even if it ends beyond that range. Line 1 belongs
to no range. A compressed file (one with a ``codec``) is not splittable, so it is streamed as a single range.
"""

from __future__ import annotations

import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwatch.sources.byte_files import locate
from liftwatch.sources.compression import CODECS, is_intact

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size of each chunk of lines returned to Spark.
_CHUNK_BYTES = 1 << 18

RangeReader = Callable[[io.BufferedReader, Mapping], Iterable[tuple]]


def map_ranges(ranges_df: DataFrame, reader: RangeReader, fields_ddl: str) -> DataFrame:
    """Run ``reader`` from each range's start offset and return its ``fields_ddl`` rows with the range's columns."""
    reader_schema = StructType.fromDDL(fields_ddl)
    schema = StructType([*ranges_df.schema, *reader_schema])
    field_names = reader_schema.names
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = locate(span["path"])
            _require_unchanged(span)
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                file.seek(span["start"])
                for values in reader(file, span):
                    yield pa.RecordBatch.from_pylist(
                        [{**span, **dict(zip(field_names, values))}], arrow_schema
                    )
            _require_unchanged(span)

    return ranges_df.mapInArrow(read_partition, schema)


def survey(file: io.BufferedReader, span: Mapping) -> Iterator[tuple[int, str | None]]:
    """Yield the range's line feed count and, for a file's first range, the header line.

    The last range reports 0, since no later range needs its count. A compressed file that is corrupt
    at any point has a null header line.
    """
    if span["codec"]:
        is_valid = is_intact(file, span["codec"])
        file.seek(0)
        yield 0, (
            _decode_lines(CODECS[span["codec"]](file).readline()) if is_valid else None
        )
        return
    n_line_feeds = (
        file.read(span["end"] - span["start"]).count(b"\n")
        if span["end"] < span["size"]
        else 0
    )
    file.seek(0)
    yield n_line_feeds, None if span["start"] else _decode_lines(file.readline())


def pieces(file: io.BufferedReader, span: Mapping) -> Iterator[tuple[int, str]]:
    """Yield the range's lines in multi-line chunks, each with its line offset within the range."""
    line_offset = 0
    stream = _read_range_lines(file, span)
    while chunk := stream.read(_CHUNK_BYTES) + stream.readline():
        yield line_offset, _decode_lines(chunk)
        line_offset += chunk.count(b"\n")


def digest(file: io.BufferedReader, span: Mapping) -> Iterator[tuple[bytes]]:
    yield (hashlib.sha256(file.read(span["end"] - span["start"])).digest(),)


def _read_range_lines(file: io.BufferedReader, span: Mapping) -> BinaryIO:
    if span["codec"]:
        stream = CODECS[span["codec"]](file)
        stream.readline()
        return stream
    has_line_feed = file.readline(span["end"] - span["start"]).endswith(b"\n")
    return io.BytesIO(
        file.read(span["end"] - file.tell()) + file.readline() if has_line_feed else b""
    )


def _require_unchanged(span: Mapping) -> None:
    """Raise if the file changed since it was listed, to avoid applying one version's header to another's lines."""
    file_system, path = locate(span["path"])
    file_info = file_system.get_file_info(path)
    if (file_info.size, file_info.mtime_ns) != (span["size"], span["modified"]):
        raise OSError(f"{span['path']} has changed since it was listed")


def _decode_lines(lines: bytes) -> str:
    return lines.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(errors="replace")
