"""Jobs that backfill a live table by replaying stored history in several loads, then return its final rows.

Each job can be resumed by rerunning it with the same ``output_dir``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from liftwatch.models.neighbours import build_failure_model, build_rate_model
from liftwatch.sources.storage import resolve_output_folder
from liftwatch.sources.tables import read_readings, read_table
from liftwatch.sources.upload_store import UploadStore
from liftwatch.streaming import readings
from liftwatch.streaming.daily_report import live_daily_report
from liftwatch.streaming.replay import (
    N_LOADS,
    replay,
    replay_in_order,
    split_into_loads,
)
from liftwatch.streaming.sealing import live_sealed_half_hours
from liftwatch.streaming.slope_store import SlopeStore
from liftwatch.streaming.statuses import live_report
from liftwatch.streaming.uploads import live_upload_tables


def stream_window_slopes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute half-hour slopes from streaming readings, updating them when late data arrives."""
    folder = resolve_output_folder(spark, output_dir, "live_slopes")
    return replay(spark, data_dir, "pump_readings", readings.live_slopes, folder)


def stream_shut_in_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Raise shut-in alerts per half-hour window, and retract those invalidated by later readings."""
    folder = resolve_output_folder(spark, output_dir, "live_alerts")
    return replay(
        spark, data_dir, "pump_readings", readings.live_shut_in_alerts, folder
    )


def stream_window_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each half-hour window from its slopes, and update the prediction as more readings arrive."""
    codes_df = read_table(spark, data_dir, "status_codes")
    job = partial(
        readings.live_statuses,
        failure=build_failure_model(spark, data_dir),
        codes=codes_df,
    )
    return replay(
        spark,
        data_dir,
        "pump_readings",
        job,
        resolve_output_folder(spark, output_dir, "live_statuses"),
    )


def stream_rate_estimates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run a streaming virtual flow meter that appends a rate estimate for each reading exactly once."""
    job = partial(readings.live_rate_estimates, rate=build_rate_model(spark, data_dir))
    return replay(
        spark,
        data_dir,
        "pump_readings",
        job,
        resolve_output_folder(spark, output_dir, "live_rates"),
    )


def stream_latest_values(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest value per well and channel, allowing for out-of-order readings."""
    folder = resolve_output_folder(spark, output_dir, "live_values")
    return replay(spark, data_dir, "pump_readings", readings.live_latest_values, folder)


def stream_sealed_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_loads: int = N_LOADS,
) -> DataFrame:
    """Publish each half-hour window's means once, when the well's event time is ten minutes past the window end."""
    folder = resolve_output_folder(spark, output_dir, "live_means")
    return replay_in_order(
        spark, data_dir, "reading_id", live_sealed_half_hours, folder, n_loads
    )


def stream_dominant_status(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the three-hour report from a stream of statuses."""
    return replay(
        spark,
        data_dir,
        "status_log",
        live_report,
        resolve_output_folder(spark, output_dir, "live_report"),
    )


def stream_event_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    delay_minutes: int = 10,
    n_loads: int = N_LOADS,
) -> DataFrame:
    """Build the three-hour report from streaming readings, publishing each finalized day once and evicting its state.

    A day is finalized when any well's event time is ``delay_minutes`` past its end. Open days have no rows yet.
    """
    job = partial(
        live_daily_report,
        failure=build_failure_model(spark, data_dir),
        delay=timedelta(minutes=delay_minutes),
    )
    folder = resolve_output_folder(spark, output_dir, "live_daily_report")
    return replay_in_order(spark, data_dir, "reading_time", job, folder, n_loads)


def stream_upload_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild a well's half-hour pressure and rate whenever a newer sensor file arrives for it."""
    return replay(
        spark,
        data_dir,
        "uploads",
        live_upload_tables,
        resolve_output_folder(spark, output_dir, "live_uploads"),
    )


def incremental_slope_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_loads: int = N_LOADS,
) -> DataFrame:
    """Incrementally merge each load into the stored half-hour slope sums without rereading earlier loads.

    A rerun with the same ``output_dir`` merges only the readings added since the previous run.
    """
    slope_store = SlopeStore(
        spark, resolve_output_folder(spark, output_dir, "slope_sums")
    )
    loads = split_into_loads(
        read_readings(spark, data_dir),
        "reading_id",
        n_loads,
        done=slope_store.table.batches(),
    )
    for load_id, load_df in loads.items():
        slope_store.merge(load_id, load_df)
    return slope_store.read()


def upload_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_loads: int = N_LOADS,
) -> DataFrame:
    """Upsert each load of uploads, keeping the latest sensor file and production file per well."""
    upload_store = UploadStore(
        spark, resolve_output_folder(spark, output_dir, "current_files")
    )
    for load_df in split_into_loads(
        read_table(spark, data_dir, "uploads"), "upload_id", n_loads
    ).values():
        upload_store.merge(load_df)
    return upload_store.inventory()
