"""Ingestion jobs for uploads and files. Unparseable input is reported alongside the output without failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, explode

from liftwatch.functions.cells import clean_name
from liftwatch.operators import column_trends, date_orders, time_layouts
from liftwatch.operators.columns import explode_variants
from liftwatch.sources import production_files, sensor_files
from liftwatch.sources.delimited import filter_valid_rows, with_header
from liftwatch.sources.disk_files import DiskFiles, find_files
from liftwatch.sources.rate_files import parse_flow_tests
from liftwatch.sources.storage import (
    materialise,
    resolve_output_folder,
    releases_work_tables,
    store,
    write_concurrently,
)
from liftwatch.sources.tables import read_table
from liftwatch.sources.well_tables import WellOutputs, range_partition_and_sort


@releases_work_tables
def sensor_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse all uploaded sensor files into one typed table. With ``strict``, an unparseable timestamp fails the job.

    The output is range-partitioned and sorted by well and time, so single-well queries can skip unrelated files.
    """
    folder = resolve_output_folder(spark, output_dir, "sensor_files")
    uploads = read_table(spark, data_dir, "uploads")
    lines = materialise(sensor_files.parse_all_lines(uploads, strict=strict))
    tables = {
        "readings": range_partition_and_sort(
            filter_valid_rows(lines), "well", "reading_time", "upload_id", "line_no"
        ),
        "dropped_lines": lines.dropna(subset="fault").select(
            "upload_id", "well", "line_no", "line", "fault"
        ),
        "rejected_files": sensor_files.rejected_files(uploads),
    }
    writes = (
        partial(store, df, f"{folder}/{name}.parquet") for name, df in tables.items()
    )
    return write_concurrently(spark, *writes)[0]


def export_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    wells: Sequence[str] = (),
    output_dir: str | None = None,
    date_order: str | None = None,
) -> DataFrame:
    """Parse ``<well>.csv`` sensor exports on disk, each with its own header, into typed readings.

    ``data_dir`` is the export folder or a single file. If ``wells`` is given, only their files are read,
    and a missing file raises an error. Files with no parseable lines are listed in ``rejected_files.parquet``.

    Setting ``date_order`` to vote, month_first or day_first accepts timestamps in any common format and
    writes the date order inferred from each file's timestamps to ``date_orders.parquet``.
    """
    exports = DiskFiles.read(find_files(spark, data_dir, wells))
    folder = resolve_output_folder(spark, output_dir, "sensor_exports")
    store(
        sensor_files.find_rejected_exports(exports), f"{folder}/rejected_files.parquet"
    )
    if date_order:
        store(
            date_orders.vote(sensor_files.parse_untimed_exports(exports), ["well"]),
            f"{folder}/date_orders.parquet",
        )
    return sensor_files.parse_exports(
        exports, times=sensor_files.TimestampParser(date_order=date_order)
    )


def mixed_time_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    wells: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Parse exports like `export_scan`, but infer the timestamp format for each file.

    ``time_layouts.parquet`` reports each file's format, its count of unparseable timestamps, and whether the
    day/month order is ambiguous. The main job parses its exports the same way when ``infer_times`` is set.
    """
    exports = DiskFiles.read(find_files(spark, data_dir, wells))
    folder = resolve_output_folder(spark, output_dir, "mixed_times")
    store(
        sensor_files.find_rejected_exports(exports), f"{folder}/rejected_files.parquet"
    )
    return ingest_mixed_times(
        sensor_files.parse_untimed_exports(exports), ["well"], folder
    )


def ingest_mixed_times(
    lines: DataFrame, file_key: Sequence[str], folder: str
) -> DataFrame:
    """Parse ``time_text`` using each file's inferred timestamp format, and write the inference report to ``folder``."""
    inferred_formats = store(
        time_layouts.vote(lines, file_key), f"{folder}/time_layouts.parquet"
    )
    return time_layouts.read_times(lines, inferred_formats, file_key)


@releases_work_tables
def column_trend_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    wells: Sequence[str] = (),
    output_dir: str | None = None,
    infer_times: bool = False,
    date_order: str | None = None,
) -> DataFrame:
    """Compute half-hour means and slopes for all numeric columns of the exports in ``data_dir``, including unknown channels.

    A column is inferred as numeric if numeric values outnumber non-numeric ones in its file. The per-well outputs
    are ``columns.csv`` (each column's inferred type), ``slopes.csv``, ``grid.csv`` (the means of all
    half-hour windows, including empty ones) and ``rejected_files.csv``.
    """
    exports = DiskFiles.read(find_files(spark, data_dir, wells))
    cells = sensor_files.parse_all_cells(
        exports, times=sensor_files.TimestampParser(infer_times, date_order)
    )
    summary = materialise(column_trends.summarise_cells(cells))
    column_types = materialise(column_trends.infer_types(exports.files, summary))
    trends = column_trends.get_numeric_trends(summary, column_types)
    outputs = WellOutputs.of_run(
        resolve_output_folder(spark, output_dir, "column_trends"), exports.files
    )
    write_concurrently(
        spark,
        lambda: outputs.write("columns.csv", column_types, "column_no"),
        lambda: outputs.write(
            "slopes.csv", trends.drop("mean_value"), "window_start", "column_no"
        ),
        lambda: outputs.write(
            "grid.csv",
            column_trends.build_mean_grid(trends, column_types),
            "window_start",
            "column_no",
        ),
        lambda: outputs.write(
            "rejected_files.csv", sensor_files.find_rejected_exports(exports)
        ),
    )
    return trends


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload can be analysed and which expected columns are missing."""
    return sensor_files.validate_uploads(read_table(spark, data_dir, "uploads"))


def upload_date_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range and inferred day/month order of each uploaded sensor file that has data rows.

    Any common timestamp format is accepted. Files flagged ``in_doubt`` are ambiguous; confirm the order with the sender.
    """
    return date_orders.vote(
        sensor_files.extract_time_texts(read_table(spark, data_dir, "uploads")),
        ["upload_id", "well"],
    )


def sensor_default_columns(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Prepare uploaded sensor files for a single-model run by adding missing columns with default values."""
    uploads = read_table(spark, data_dir, "uploads")
    folder = resolve_output_folder(spark, output_dir, "sensor_defaults")
    store(
        sensor_files.find_defaulted_columns(uploads), f"{folder}/added_columns.parquet"
    )
    return sensor_files.parse_with_defaults(uploads)


def production_file_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded twelve-column production sheets into a typed daily table."""
    uploads = read_table(spark, data_dir, "uploads")
    folder = resolve_output_folder(spark, output_dir, "production_files")
    store(
        production_files.find_malformed_sheets(uploads),
        f"{folder}/rejected_files.parquet",
    )
    return store(production_files.parse_sheets(uploads), f"{folder}/production.parquet")


def watercut_file_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the date and water cut (raw, directly cast and cleaned) from uploaded production files."""
    uploads = read_table(spark, data_dir, "uploads")
    folder = resolve_output_folder(spark, output_dir, "watercut_files")
    store(
        production_files.find_sheets_without_watercut(uploads),
        f"{folder}/rejected_files.parquet",
    )
    return production_files.parse_watercut(uploads)


def rate_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and observed rates from all flow test files."""
    return parse_flow_tests(read_table(spark, data_dir, "rate_files"))


def header_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column name in the uploaded files with its normalised form and file count."""
    text_by_kind = {
        "sensor": {"text": col("sensor_csv")},
        "production": {"text": col("prod_csv")},
    }
    files = read_table(spark, data_dir, "uploads").select(
        explode_variants("file_kind", text_by_kind)
    )
    names = with_header(files, "text").select(
        "file_kind", explode(array_distinct("header")).alias("raw_name")
    )
    file_counts = (
        names.filter(col("raw_name") != "")
        .groupBy("file_kind", "raw_name")
        .agg(count("*").alias("n_files"))
    )
    return file_counts.select(
        "file_kind",
        "raw_name",
        clean_name(col("raw_name")).alias("clean_name"),
        "n_files",
    )
