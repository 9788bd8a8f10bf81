"""Load each well's sensor file and production sheet from uploads or from disk."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by

from liftwatch.sources import production_files, sensor_files
from liftwatch.sources.disk_files import SUFFIX, DiskFiles, find_files
from liftwatch.sources.job_input import assign_reading_ids
from liftwatch.sources.storage import materialise
from liftwatch.sources.upload_store import filter_accepted_uploads, latest


class WellFiles(NamedTuple):
    """File metadata and parsed contents for a set of wells.

    ``files`` holds each well's ``sensor_upload_id``, ``prod_upload_id`` and ``has_sheet``.
    ``watercuts`` holds ``wc`` per well and ``prod_date``, deduplicated by keeping the first row for each date.
    """

    files: DataFrame
    readings: DataFrame
    watercuts: DataFrame


def current_files(uploads: DataFrame, wells: Sequence[str] = ()) -> WellFiles:
    """Load each well's latest sensor file and production sheet, valid or not. They may come from different uploads."""
    uploads = filter_accepted_uploads(
        uploads.filter(col("well").isin(*wells)) if wells else uploads
    )
    sensors = latest(uploads, "well")
    sheets = latest(uploads.filter(col("prod_csv").isNotNull()), "well")
    return _build_well_files(
        sensors,
        sheets,
        sensor_files.parse_readings(sensors),
        production_files.parse_watercut(sheets),
    )


def load_well_files(
    spark: SparkSession,
    sensor_path: str,
    production_path: str | None,
    wells: Sequence[str] = (),
    time_parser: sensor_files.TimestampParser = sensor_files.TimestampParser(),
) -> WellFiles:
    """Load sensor files and production sheets from disk, with null upload IDs.

    A folder of sheets may omit some wells; a single sheet is assigned to the specified well.
    """
    exports = find_files(spark, sensor_path, wells)
    sheet_listing = exports.limit(0)
    if production_path:
        sheet_listing = find_files(
            spark, production_path, wells, required=production_path.endswith(SUFFIX)
        )
    sensors = DiskFiles.read(exports)
    sheets = DiskFiles.read(
        sheet_listing.join(exports.select("well"), "well", "left_semi")
    )
    with_null_ids = (
        source.files.withColumn("upload_id", lit(None).cast("bigint"))
        for source in (sensors, sheets)
    )
    sensor_lines = sensor_files.parse_exports(sensors, times=time_parser)
    return _build_well_files(
        *with_null_ids, sensor_lines, production_files.parse_watercut_on_disk(sheets)
    )


def _build_well_files(
    sensors: DataFrame,
    sheets: DataFrame,
    sensor_lines: DataFrame,
    sheet_lines: DataFrame,
) -> WellFiles:
    sheet_metadata = sheets.select(
        "well", col("upload_id").alias("prod_upload_id"), lit(True).alias("has_sheet")
    )
    files = sensors.select("well", col("upload_id").alias("sensor_upload_id")).join(
        sheet_metadata, "well", "left"
    )
    watercuts = sheet_lines.groupBy("well", "prod_date").agg(
        min_by("wc", "line_no").alias("wc")
    )
    return WellFiles(
        *map(materialise, (files, assign_reading_ids(sensor_lines, sensors), watercuts))
    )
