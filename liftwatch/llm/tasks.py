"""Run NumPy and Arrow code over a DataFrame's texts in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per slice; the last document may run over. Intermediate arrays take tens of times as much.
SLICE_BYTES = 1 << 20

BatchTransform = Callable[[pa.RecordBatch], Sequence[Any]]


class Shared:
    """A model of bounded size that is broadcast once and unpickled once per Python worker."""

    def __init__(self, spark: SparkSession, model: object):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})
        _release_unused_memory()

    @property
    def value(self) -> Any:
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("pickled"))
        return cache["model"]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``slice_bytes`` of the given column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
        ):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with `mapInArrow`, releasing unused memory at the end of each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    schema: str | StructType,
    func: BatchTransform,
    by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice. It must return the output columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, by, slice_bytes):
            yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)

    return map_batches(df, transform_slices, spark_schema)


def with_computed_columns(
    df: DataFrame, ddl: str, func: BatchTransform, reads: Sequence[str] = ("text",)
) -> DataFrame:
    """Add the columns ``func`` computes from the ``reads`` columns, replacing any of the same name like `withColumn`."""
    new_fields = StructType.fromDDL(ddl)
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in new_fields.names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *new_fields])
    renamed_df = df.toDF(
        *(name if name in reads else f"_{i}" for i, name in enumerate(df.columns))
    )
    return map_slices(
        renamed_df,
        schema,
        lambda batch: [*map(batch.column, passthrough_indices), *func(batch)],
        by=reads[0],
    )


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Python processes outlive a task or fit, so each pool would otherwise stay at its peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
