"""Export jobs for downstream consumers. Each job returns the rows read back from its output files."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from liftwatch.models.estimates import (
    ESTIMATE_COLUMNS,
    with_pressure_and_rate_estimates,
)
from liftwatch.models.neighbours import build_pressure_model, build_rate_model
from liftwatch.operators.columns import nullify_empty_text
from liftwatch.operators.identity import site_names
from liftwatch.operators.labels import (
    enrich_status_labels,
    of_day,
    build_published_columns,
    filter_valid_log_rows,
)
from liftwatch.schema import HALF_HOUR_KEY, READING_ID_COLUMNS, TIME_ORDER
from liftwatch.sources.files import FORMATS, save_table
from liftwatch.sources.prediction_files import read_predictions, write_predictions
from liftwatch.sources.storage import (
    materialise,
    resolve_output_folder,
    releases_work_tables,
)
from liftwatch.sources.tables import read_readings, read_table
from liftwatch.sources.well_tables import (
    read_with_row_numbers,
    read_per_well,
    write_per_well,
)

# Default date for the daily status extract.
REPORT_DAY = date(2025, 3, 30)


@releases_work_tables
def prediction_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every reading's pressure and rate estimates as formatted text, per model and well."""
    folder = resolve_output_folder(spark, output_dir, "predictions")
    readings = read_readings(spark, data_dir)
    estimates = with_pressure_and_rate_estimates(
        readings,
        build_pressure_model(spark, data_dir),
        build_rate_model(spark, data_dir),
    )
    estimates = materialise(
        estimates.select(*READING_ID_COLUMNS, *ESTIMATE_COLUMNS.values())
    )
    for model, column in ESTIMATE_COLUMNS.items():
        write_predictions(estimates, column, model, folder)
    return reduce(
        DataFrame.union,
        (
            read_predictions(spark, model, folder, readings)
            for model in ESTIMATE_COLUMNS
        ),
    )


def status_table_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each well's status log as CSV, mapped to the three published labels with code, recommendation and reason."""
    status_log = read_table(spark, data_dir, "status_log")
    statuses = enrich_status_labels(
        filter_valid_log_rows(status_log), read_table(spark, data_dir, "status_codes")
    ).select(
        *HALF_HOUR_KEY,
        col("status").alias("logged_status"),
        *build_published_columns(col("prediction")),
    )
    path = f"{resolve_output_folder(spark, output_dir, 'status_tables')}/statuses.csv"
    # Log rows have no ID, so salt with the input partition ID to let heavily duplicated rows span partitions.
    salted = statuses.withColumn("origin", spark_partition_id())
    write_per_well(
        salted,
        path,
        ["window_start", "logged_status", "origin"],
        columns=statuses.columns,
        wells=status_log,
    )
    return read_per_well(spark, path, statuses.schema, wells=status_log)


def status_day_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Export the fleet's half-hour statuses and their codes for one calendar day."""
    status_log = of_day(read_table(spark, data_dir, "status_log"), day)
    statuses = enrich_status_labels(
        status_log, read_table(spark, data_dir, "status_codes")
    ).drop("recommendation")
    return save_table(
        statuses,
        f"{resolve_output_folder(spark, output_dir, 'status_day')}/statuses_{day}.csv",
    )


def well_identity_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each well's distinct site names. The one with ``identity_no`` 1 is used to name the well's other files."""
    folder = resolve_output_folder(spark, output_dir, "identities")
    return save_table(
        site_names(read_readings(spark, data_dir)), f"{folder}/site_names.csv"
    )


def sorted_readings_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each well's readings sorted by timestamp, nulls last, and return their row numbers in the output."""
    readings = read_table(spark, data_dir, "pump_readings")
    path = f"{resolve_output_folder(spark, output_dir, 'sorted_readings')}/readings.parquet"
    write_per_well(readings, path, TIME_ORDER)
    return read_with_row_numbers(spark, path, readings.schema, TIME_ORDER).select(
        *READING_ID_COLUMNS, "row_no"
    )


def table_format_roundtrip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the readings through every supported file format to show that no data is lost."""
    folder = resolve_output_folder(spark, output_dir, "formats")
    readings = nullify_empty_text(read_readings(spark, data_dir))
    reloaded_tables = (
        save_table(readings, f"{folder}/readings{suffix}").select(
            lit(file_format).alias("file_format"), "*"
        )
        for suffix, file_format in FORMATS.items()
    )
    return reduce(DataFrame.union, reloaded_tables)
