"""Backfill a streaming job by replaying a stored table in several batches.

No rows are copied. The job's inbox receives only small manifests listing splits of the table's files. Spark
tracks the manifests like any file source input, and each batch reads the row groups referenced by one manifest.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    sequence,
    substring_index,
    unix_millis,
)

from liftwatch.functions.times import epoch_micros
from liftwatch.schema import get_table_ddl
from liftwatch.settings import get_shuffle_partitions
from liftwatch.sources.parquet_pieces import PIECES, Bounds, read_splits
from liftwatch.sources.storage import (
    resolve_uri,
    deliver,
    list_table_files,
    list_completed_folders,
    read_success_marker,
    make_folder,
)
from liftwatch.sources.tables import read_table, table_path
from liftwatch.streaming.live import LiveTable

N_LOADS = 3
# Minimum number of splits per batch, so that it runs as several tasks, and approximate maximum split size.
SPLITS_PER_BATCH = 4
SPLIT_BYTES = 16 << 20

_VERSION_COLUMNS = ["name", "size", "modified"]

# Builds a live table from a streaming DataFrame and an output folder.
StreamingJob = Callable[[DataFrame, str], LiveTable]


class TableStreamSource:
    """A streaming source over an input table. Files are keyed by relative path, and listings are never collected."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str, folder: str):
        self.spark = spark
        self.table = table
        self.path = table_path(data_dir, table)
        self._folder = folder
        self._inbox = f"{folder}/inbox"
        make_folder(spark, self._inbox)
        self.n_loads = len(list_completed_folders(spark, self._inbox))

    def stream(self) -> DataFrame:
        """Return a stream of the rows in all enqueued splits, using the table's declared schema."""
        manifest_reader = self.spark.readStream.schema(PIECES).options(
            recursiveFileLookup=True, maxFilesPerTrigger=1
        )
        splits_df = manifest_reader.parquet(self._inbox).repartition(
            get_shuffle_partitions(self.spark)
        )
        return read_splits(
            splits_df, resolve_uri(self.spark, self.path), get_table_ddl(self.table)
        )

    def files(self) -> DataFrame:
        """List the ``name``, ``size`` and ``modified`` time of each non-empty file currently in the table."""
        relative_path = substring_index("path", f"/{self.table}.parquet", -1)
        files_df = list_table_files(self.spark, self.path).select(
            relative_path, "length", unix_millis("modificationTime")
        )
        return files_df.toDF(*_VERSION_COLUMNS).filter(col("size") > 0)

    def delivered_files(self) -> DataFrame:
        """Like `files`, but return the metadata recorded when each file was enqueued."""
        splits_df = (
            self.spark.read.schema(PIECES)
            .option("recursiveFileLookup", True)
            .parquet(self._inbox)
        )
        return splits_df.filter(col("piece") == 0).select(*_VERSION_COLUMNS)

    def last_note(self) -> str | None:
        return read_success_marker(self.spark, f"{self._inbox}/{self.n_loads - 1}")

    def deliver(
        self,
        files_df: DataFrame,
        n_batches: int,
        bounds: Bounds | None = None,
        note: str = "",
    ) -> None:
        """Enqueue the files as ``n_batches`` micro-batches, optionally limited to the rows within ``bounds``."""
        if not (total_bytes := files_df.agg(F.sum("size")).first()[0]):
            return
        split_bytes = min(
            SPLIT_BYTES, math.ceil(total_bytes / (n_batches * SPLITS_PER_BATCH))
        )
        splits_df = (
            files_df.withColumn("n_pieces", ceil(col("size") / split_bytes))
            .withColumn("piece", explode(sequence(lit(0), col("n_pieces") - 1)))
            .withColumn("bounds", lit(json.dumps(bounds or {})))
        )
        manifests_df = splits_df.repartitionByRange(n_batches, "name", "piece")
        deliver(manifests_df, f"{self._inbox}/{self.n_loads}", self._folder, note)
        self.n_loads += 1


def replay(
    spark: SparkSession, data_dir: str, table: str, job: StreamingJob, folder: str
) -> DataFrame:
    """Stream an input table through a job in arbitrary order and return the job's output.

    Each run processes only new files. The job fails if a previously streamed file was deleted or its size
    or modification time changed, because its rows can't be retracted.
    """
    source = TableStreamSource(spark, data_dir, table, folder)
    files_df = source.files()
    if source.n_loads:
        enqueued_df = source.delivered_files()
        if changed_file := enqueued_df.join(
            files_df, _VERSION_COLUMNS, "left_anti"
        ).first():
            raise ValueError(
                f"{source.path}{changed_file.name} has changed or gone since it was streamed; use a new output"
            )
        files_df = files_df.join(enqueued_df, "name", "left_anti")
    source.deliver(files_df, N_LOADS)
    live_table = job(source.stream(), folder)
    live_table.catch_up()
    return live_table.read()


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    order: str,
    job: StreamingJob,
    folder: str,
    n_loads: int = N_LOADS,
) -> DataFrame:
    """Stream readings through a job in ascending ranges of ``reading_id`` or ``reading_time`` and return its output.

    Ordering by time skips readings with a null timestamp. Each load records its own bounds and those of the
    pending loads, so a rerun first completes an interrupted run and then processes newly arrived readings,
    even if their timestamps fall in ranges that were already processed.
    """
    source = TableStreamSource(spark, data_dir, "pump_readings", folder)
    readings_df = read_table(spark, data_dir, "pump_readings")
    live_table = job(source.stream(), folder)
    if planned_loads := json.loads(source.last_note() or "[]"):
        live_table.catch_up()
        readings_df = readings_df.filter(
            col("reading_id") > max(planned_loads[-1]["reading_id"])
        )

    key = epoch_micros(col(order)) if order == "reading_time" else col(order)
    *id_range, min_key, max_key = readings_df.agg(
        F.min("reading_id"), F.max("reading_id"), F.min(key), F.max(key)
    ).first()
    loads = [
        *planned_loads[1:],
        *(
            {"reading_id": id_range, order: key_range}
            for key_range in _split_range(min_key, max_key, n_loads)
        ),
    ]
    for index, bounds in enumerate(loads):
        source.deliver(source.files(), 1, bounds, note=json.dumps(loads[index:]))
        live_table.catch_up()
    return live_table.read()


def split_into_loads(
    df: DataFrame, key: str, n_loads: int, done: Sequence[int] = ()
) -> dict[int, DataFrame]:
    """Split the rows not covered by the completed loads in ``done`` into consecutive ranges of ``key``.

    ``key`` must be a monotonically increasing ID. Each load's ID is its upper bound and acts as a high-water
    mark, so a rerun processes exactly the remaining rows, even if the table has grown or is split differently.
    """
    remaining_df = df.filter(col(key) > max(done)) if done else df
    ranges = _split_range(*remaining_df.agg(F.min(key), F.max(key)).first(), n_loads)
    return {end: df.filter(col(key).between(start, end)) for start, end in ranges}


def _split_range(
    min_key: int | None, max_key: int | None, n_loads: int
) -> list[tuple[int, int]]:
    if n_loads < 1:
        raise ValueError("There must be at least one load")
    if min_key is None:
        return []
    upper_bounds = sorted(
        {min_key + (max_key - min_key) * i // n_loads for i in range(1, n_loads + 1)}
    )
    return list(zip([min_key, *(end + 1 for end in upper_bounds)], upper_bounds))
