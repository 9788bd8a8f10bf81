"""Size thresholds at which operators switch strategy. They affect speed and memory, never results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum rows per segment when a skewed key is split across tasks.
SEGMENT_ROWS = IntSetting("spark.liftwatch.segmentRows", 8_192)
# Approximate maximum rows per task in a stage that sorts or aggregates all its rows.
TASK_ROWS = IntSetting("spark.liftwatch.taskRows", 500_000)
# Lookup tables up to this size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.liftwatch.broadcastBytes", 64 * 1024 * 1024)
# Maximum examples to broadcast for a nearest-neighbour search; larger sets are partitioned into cells.
BROADCAST_EXAMPLES = IntSetting("spark.liftwatch.broadcastExamples", 65_536)
# Target number of examples per nearest-neighbour search cell.
CELL_EXAMPLES = IntSetting("spark.liftwatch.cellExamples", 8_192)
# Pickled models are broadcast, so any larger than this are rejected.
PICKLE_BYTES = IntSetting("spark.liftwatch.pickleBytes", 256 * 1024 * 1024)
# Text files on disk are read in byte ranges of this size.
RANGE_BYTES = IntSetting("spark.liftwatch.rangeBytes", 8 * 1024 * 1024)
# Number of changed files that a store ingests per step.
STEP_FILES = IntSetting("spark.liftwatch.stepFiles", 10_000)

# Without this, Spark keeps the shuffle files of a finished write until garbage collection runs on the driver.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate a partition count that bounds memory per task and uses all cores unless the input is small.

    Spark's own estimate is based on compressed size and never exceeds the session's partition count.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / SEGMENT_ROWS.of(spark)),
    )
    return max(1, parallelism, math.ceil(n_rows / TASK_ROWS.of(spark)))


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults, without overriding keys already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
