"""Read corpus tables and materialize work tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwatch.session import SMALL_ARROW_BATCH_CONFIG
from liftwatch.settings import defaults
from liftwatch.sources.storage import materialise
from liftwatch.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``labels``, ``pages`` or ``conversations``, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Write a work table to the shared directory and let Spark delete its upstream shuffle files immediately.

    The files are no longer needed, so an operator's peak disk usage is that of its largest step, not the sum of all.
    """
    with defaults(
        df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true", **SMALL_ARROW_BATCH_CONFIG}
    ):
        return materialise(df)
