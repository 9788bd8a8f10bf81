"""Read Parquet files as splits, so that a stream can process a table in place in micro-batches.

A split is a row with the `PIECES` schema. It identifies a file in the table and a range of its row groups.
Its optional ``bounds`` are JSON with an inclusive min and max per column, with timestamps in microseconds.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwatch.sources.byte_files import locate

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "name string, size bigint, modified bigint, n_pieces bigint, piece bigint, bounds string"
# Target size in stored bytes and maximum row count of a record batch.
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 1 << 15
# Hive's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Bounds = Mapping[str, Sequence[int]]


def read_splits(splits: DataFrame, table: str, schema_ddl: str) -> DataFrame:
    """Read a batch or stream of splits from the table at the given URI. Missing columns are filled with null."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            yield from read_split_batches(table, split, arrow_schema)

    return splits.mapInArrow(read_partition, schema)


def read_split_batches(
    table: str, piece: Mapping, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the record batches of one split, skipping row groups whose statistics fall outside its bounds."""
    file_system, path = locate(table + piece["name"])
    bounds = json.loads(piece["bounds"])
    partition_values = _parse_partition_values(piece["name"])
    with file_system.open_input_file(path) as input_file:
        if input_file.size() != piece["size"]:
            raise OSError(f"{path} has changed since it was listed")
        file = pq.ParquetFile(input_file, coerce_int96_timestamp_unit="us")
        offsets = [
            0,
            *accumulate(
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            ),
        ]
        start, stop = _get_split_row_range(offsets, piece["piece"], piece["n_pieces"])
        for group, (group_start, group_stop) in enumerate(pairwise(offsets)):
            if max(group_start, start) < min(group_stop, stop) and _row_group_may_match(
                file, group, bounds, schema
            ):
                for batch in _read_rows(
                    file, group, start - group_start, stop - group_start, schema
                ):
                    yield _filter_by_bounds(
                        _conform_to_schema(batch, partition_values, schema), bounds
                    )


def _get_split_row_range(
    offsets: list[int], piece: int, n_pieces: int
) -> tuple[int, ...]:
    """Return a split's half-open row range, aligned to row groups unless there are fewer groups than splits."""
    split_points = offsets if len(offsets) > n_pieces else range(offsets[-1] + 1)
    return tuple(
        split_points[(len(split_points) - 1) * index // n_pieces]
        for index in (piece, piece + 1)
    )


def _row_group_may_match(
    file: pq.ParquetFile, group: int, bounds: Bounds, schema: pa.Schema
) -> bool:
    metadata = file.metadata.row_group(group)
    for chunk in map(metadata.column, range(metadata.num_columns)):
        name = chunk.path_in_schema
        stats = chunk.statistics
        if (
            name in bounds
            and file.schema_arrow.field(name).type == schema.field(name).type
        ):
            lower, upper = bounds[name]
            if (
                stats is not None
                and stats.has_min_max
                and (stats.max_raw < lower or stats.min_raw > upper)
            ):
                return False
    return True


def _read_rows(
    file: pq.ParquetFile, group: int, start: int, stop: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    metadata = file.metadata.row_group(group)
    offset = 0
    batch_size = min(
        _BATCH_ROWS,
        1 + _BATCH_BYTES * metadata.num_rows // max(metadata.total_byte_size, 1),
    )
    columns = [name for name in file.schema_arrow.names if name.lower() in schema.names]
    for batch in file.iter_batches(batch_size, [group], columns, use_threads=False):
        if offset + len(batch) > start:
            yield batch.slice(0, stop - offset).slice(max(start - offset, 0))
        if (offset := offset + len(batch)) >= stop:
            return


def _parse_partition_values(name: str) -> dict[str, str]:
    partitions = re.findall(r"/([^/=]+)=([^/]*)(?=/)", name)
    return {
        column.lower(): unquote(value)
        for column, value in partitions
        if value != _NULL_PARTITION
    }


def _conform_to_schema(
    batch: pa.RecordBatch, partition_values: Mapping[str, str], schema: pa.Schema
) -> pa.RecordBatch:
    arrays = {name.lower(): batch[name] for name in batch.schema.names}
    arrays |= {
        name: pa.repeat(value, len(batch)) for name, value in partition_values.items()
    }
    casts = {
        field.name: pc.CastOptions(field.type, allow_time_truncate=True)
        for field in schema
    }
    columns = [
        arrays.get(name, pa.nulls(len(batch))).cast(options=cast)
        for name, cast in casts.items()
    ]
    return pa.record_batch(columns, schema=schema)


def _filter_by_bounds(batch: pa.RecordBatch, bounds: Bounds) -> pa.RecordBatch:
    for name, (lower, upper) in bounds.items():
        values = batch[name].cast(pa.int64())
        batch = batch.filter(
            pc.and_(pc.greater_equal(values, lower), pc.less_equal(values, upper))
        )
    return batch
