"""Load a job's input readings from the fleet table, another table, or sensor exports on disk."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, crc32, row_number, shiftleft

from liftwatch.operators.columns import (
    conform_to_schema,
    nullify_non_finite,
    require_columns,
)
from liftwatch.operators.joins import join_lookup_table
from liftwatch.schema import SENSOR_HEADERS, TABLE_SCHEMAS
from liftwatch.sources.disk_files import DiskFiles, find_files
from liftwatch.sources.sensor_files import (
    TimestampParser,
    parse_exports,
    find_rejected_exports,
)
from liftwatch.sources.storage import list_table_files, materialise
from liftwatch.sources.tables import table_path

logger = logging.getLogger(__name__)

_FILE_GROUPS = 1 << 20


class JobInput(NamedTuple):
    """Cleaned readings and the wells in scope for the run, including wells with no readings."""

    readings: DataFrame
    wells: DataFrame


def load_input(
    spark: SparkSession,
    data_dir: str,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    defaults: Mapping[str, float] | None = None,
    times: TimestampParser = TimestampParser(),
) -> JobInput:
    """Load readings for the given wells, or for all wells. Missing channels use ``defaults``, or are null.

    ``input_path`` overrides the readings table in ``data_dir``. It points to a ``.parquet`` table or to
    ``<well>.csv`` exports: a folder, a glob or a single file. Input without a timestamp column raises an error.
    ``times`` controls how export timestamps are parsed.
    """
    path = input_path or table_path(data_dir, "pump_readings")
    if not _is_parquet_path(path):
        return _load_exports(
            DiskFiles.read(find_files(spark, path, wells)), path, defaults, times
        )
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, "reading_id", "well", "reading_time")
    readings_df = nullify_non_finite(
        conform_to_schema(raw_df, TABLE_SCHEMAS["pump_readings"], defaults)
    )
    if not wells:
        return JobInput(readings_df, readings_df.select("well"))
    return JobInput(
        readings_df.filter(col("well").isin(*wells)), create_wells_df(spark, wells)
    )


def list_input_files(
    spark: SparkSession, data_dir: str, input_path: str | None, wells: Sequence[str]
) -> DataFrame:
    """List the files that `load_input` reads."""
    path = input_path or table_path(data_dir, "pump_readings")
    return (
        list_table_files(spark, path)
        if _is_parquet_path(path)
        else find_files(spark, path, wells)
    )


def create_wells_df(spark: SparkSession, wells: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"well": sorted(set(wells))}), "well string")


def assign_reading_ids(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Assign each line a unique ``reading_id`` that increases with its line number. Expects one file per well.

    Files are hashed into buckets by well name and numbered within each bucket. This avoids a global sort
    in a single task, and a well's IDs rarely depend on which other wells are in the run.
    """
    bucket = crc32("well") % _FILE_GROUPS
    file_no = (
        row_number().over(Window.partitionBy(bucket).orderBy("well")) - 1
    ) * _FILE_GROUPS + bucket
    numbered_df = join_lookup_table(
        lines_df, files_df.select("well", file_no.alias("file_no")), ["well"], "inner"
    )
    reading_id = shiftleft("file_no", 32) + col("line_no")
    return numbered_df.withColumn("reading_id", reading_id).select(
        *TABLE_SCHEMAS["pump_readings"]
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".parquet")


def _load_exports(
    exports: DiskFiles,
    path: str,
    defaults: Mapping[str, float] | None,
    times: TimestampParser,
) -> JobInput:
    n_files = exports.files.count()
    n_rejected = find_rejected_exports(exports).count()
    if n_rejected == n_files:
        raise ValueError(
            f"No export in {path} has the time column {SENSOR_HEADERS['reading_time']!r}"
        )
    if n_rejected:
        logger.warning(
            "%d of the %d exports in %s can't be read; export_scan lists them",
            n_rejected,
            n_files,
            path,
        )
    lines_df = parse_exports(exports, defaults, times=times)
    return JobInput(
        materialise(assign_reading_ids(lines_df, exports.files)),
        exports.files.select("well"),
    )
