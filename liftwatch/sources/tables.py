"""Readers for the input tables, which are stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from liftwatch.operators.columns import nullify_non_finite, require_columns
from liftwatch.schema import N_ROWS, TABLE_SCHEMAS, get_table_ddl
from liftwatch.sources.files import load_table
from liftwatch.sources.storage import exists, create_empty_df

_MAX_RUN_LENGTH = 65_536


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema. Raises if the table is missing."""
    return spark.read.schema(get_table_ddl(name)).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "pump_readings"))


def read_flow_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measured flow tests, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "rate_logs"))


def read_statuses(
    spark: SparkSession, data_dir: str, status_path: str | None
) -> DataFrame:
    """Read the table at ``status_path``, or the status log by default. Raises if a table or column is missing."""
    if not status_path:
        return read_table(spark, data_dir, "status_log")
    if not _has_files(spark, status_path):
        return create_empty_df(spark, get_table_ddl("status_log"))
    statuses = load_table(spark, status_path)
    require_columns(statuses, *TABLE_SCHEMAS["status_log"])
    return _expand_status_counts(statuses)


def read_statuses_if_any(spark: SparkSession, path: str) -> DataFrame:
    """Read a status table. Return an empty DataFrame if it is missing, empty or lacks a required column."""
    if exists(spark, path) and _has_files(spark, path):
        statuses = load_table(spark, path)
        if set(TABLE_SCHEMAS["status_log"]) <= set(statuses.columns):
            return _expand_status_counts(statuses)
    return create_empty_df(spark, get_table_ddl("status_log"))


def _has_files(spark: SparkSession, path: str) -> bool:
    return bool(spark.read.format("binaryFile").load(path).inputFiles())


def _expand_status_counts(df: DataFrame) -> DataFrame:
    """Explode each status store row into ``n_rows`` copies, in chunks to limit the array size."""
    if N_ROWS in df.columns:
        chunks = df.withColumn(
            "_left", explode(sequence(N_ROWS, lit(1), lit(-_MAX_RUN_LENGTH)))
        )
        df = chunks.withColumn(
            "_copy", explode(sequence(lit(1), least("_left", lit(_MAX_RUN_LENGTH))))
        )
    return df.select(
        *(
            col(name).try_cast(data_type)
            for name, data_type in TABLE_SCHEMAS["status_log"].items()
        )
    )
