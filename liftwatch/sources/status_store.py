"""Store the fleet's half-hourly statuses in one catalog table, bucketed by well so that reports avoid a shuffle."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from liftwatch.operators.labels import filter_valid_log_rows
from liftwatch.schema import N_ROWS, TABLE_SCHEMAS, get_table_ddl
from liftwatch.settings import get_shuffle_partitions
from liftwatch.sources.storage import (
    resolve_uri,
    read_success_marker,
    glob_folders,
    make_folder,
    write_success_marker,
)

# The store's success marker holds this prefix, followed by the table name and bucket count as JSON.
_MARKER_PREFIX = "status store "


def write_status_store(
    log: DataFrame, path: str, table: str | None = None, n_buckets: int | None = None
) -> str:
    """Write a status log to ``n_buckets`` files, bucketed by well and sorted by well and time. Return the table name.

    Duplicate rows are stored once, with their count in ``n_rows``. Partial aggregation runs before the
    shuffle, so even heavy duplication leaves only a few rows per well and half-hour window.
    """
    spark = log.sparkSession
    n_buckets = n_buckets or get_shuffle_partitions(log.sparkSession)
    make_folder(spark, path)
    uri = resolve_uri(spark, path)
    table = (
        table
        or f"statuses_{hashlib.sha256(f'{uri} {n_buckets}'.encode()).hexdigest()[:16]}"
    )
    counts = (
        filter_valid_log_rows(log)
        .groupBy(*TABLE_SCHEMAS["status_log"])
        .agg(count("*").alias(N_ROWS))
    )
    writer = (
        counts.repartition(n_buckets, "well")
        .write.bucketBy(n_buckets, "well")
        .sortBy("well", "window_start")
    )
    writer.saveAsTable(table, format="parquet", mode="overwrite", path=uri)
    write_success_marker(spark, path, _MARKER_PREFIX + json.dumps([table, n_buckets]))
    return table


def is_status_store(spark: SparkSession, path: str) -> bool:
    return bool(glob_folders(spark, path)) and (
        read_success_marker(spark, path) or ""
    ).startswith(_MARKER_PREFIX)


def read_status_store(
    spark: SparkSession, path: str, wells: Sequence[str] = ()
) -> DataFrame:
    """Read the status table, which is bucketed by well. Passing ``wells`` enables bucket pruning.

    Registers the table if it is missing from the catalog, e.g. when another application wrote it.
    """
    if not is_status_store(spark, path):
        raise FileNotFoundError(f"There is no finished status store at {path}")
    table, n_buckets = json.loads(
        read_success_marker(spark, path).removeprefix(_MARKER_PREFIX)
    )
    bucket_spec = (
        f"CLUSTERED BY (well) SORTED BY (well, window_start) INTO {n_buckets:d} BUCKETS"
    )
    definition = (
        f"({get_table_ddl('status_log')}, {N_ROWS} bigint) USING parquet {bucket_spec}"
    )
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER({{table}}) {definition} LOCATION {{address}}"
    spark.sql(statement, table=table, address=resolve_uri(spark, path))
    spark.catalog.refreshTable(table)
    return (
        spark.table(table).filter(col("well").isin(*wells))
        if wells
        else spark.table(table)
    )
