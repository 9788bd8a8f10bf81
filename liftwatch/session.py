"""Spark sessions tuned for these jobs. Job results do not depend on these settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Arrow batches can reach 64 MiB by default, and each task keeps several copies off-heap.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SETTINGS = {
    **SMALL_ARROW_BATCH_CONFIG,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache size of 100, and streaming jobs reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def create_job_session(name: str, **settings: str | int) -> SparkSession:
    """Get or create the Spark session for a submitted job."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **settings})
        .getOrCreate()
    )


def create_local_session(cores: int, **settings: str | int) -> SparkSession:
    """Get or create a local Spark session for tests and experiments."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.ui.showConsoleProgress": "false",
    }
    return create_job_session("liftwatch", **{**local_settings, **settings})
