"""Jobs that produce chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from liftwatch.models.estimates import backfill_rate, with_pressure_and_rate_estimates
from liftwatch.models.neighbours import build_pressure_model, build_rate_model
from liftwatch.operators import charts
from liftwatch.operators.blocks import by_plain_rule
from liftwatch.operators.half_hours import window_slopes
from liftwatch.operators.pyramid import Pyramid
from liftwatch.schema import READING_ID_COLUMNS, SLOPES, get_table_ddl
from liftwatch.sources import sensor_files
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.files import load_table
from liftwatch.sources.job_input import load_input
from liftwatch.sources.storage import (
    list_table_files,
    fingerprint_files,
    materialise,
    resolve_output_folder,
    releases_work_tables,
)
from liftwatch.sources.tables import (
    read_readings,
    read_statuses,
    read_table,
    table_path,
)
from liftwatch.sources.upload_store import filter_accepted_uploads, get_newer_uploads

_CHARTED = "well string, upload_id bigint, uploaded_at timestamp_ntz, model bigint"


def slope_chart_payload(
    spark: SparkSession,
    data_dir: str,
    *,
    status_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the ordered slope series and event bands per well and day, and write each row as a JSON document."""
    blocks = by_plain_rule(read_statuses(spark, data_dir, status_path))
    payloads = materialise(
        charts.build_daily_payloads(
            window_slopes(read_readings(spark, data_dir)), blocks
        )
    )
    folder = resolve_output_folder(spark, output_dir, "charts")
    charts.to_chart_documents(payloads).write.mode("overwrite").json(
        f"{folder}/charts.json"
    )
    return payloads


def zoom_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-hour slopes for each zoom request's well and time range. Only requested days are fitted."""
    requests = read_table(spark, data_dir, "zoom_requests")
    readings = charts.RequestedDays.of(requests).keep(
        read_readings(spark, data_dir), "reading_time"
    )
    return charts.get_slopes_in_view(requests, window_slopes(readings))


def zoom_bands(
    spark: SparkSession, data_dir: str, *, status_path: str | None = None
) -> DataFrame:
    """Return the visible event bands and label positions for each zoom request. Only requested days are read."""
    requests = read_table(spark, data_dir, "zoom_requests")
    requested_days = charts.RequestedDays.of(requests)
    readings = requested_days.keep(read_readings(spark, data_dir), "reading_time")
    status_log = requested_days.keep(
        read_statuses(spark, data_dir, status_path), "window_start"
    )
    return charts.get_bands_in_view(
        requests, window_slopes(readings), by_plain_rule(status_log)
    )


@releases_work_tables
def zoom_chart_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    max_buckets: int = 200,
    request_path: str | None = None,
    pyramid_path: str | None = None,
    input_path: str | None = None,
    wells: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Downsample the flow rate and the seven slopes to at most ``max_buckets`` min/max buckets per zoom request.

    A pyramid of min/max values at every bucket width is first written to ``output_dir``. Pass that directory as
    ``pyramid_path`` to serve later requests, such as the table at ``request_path``, without scanning the readings.
    A run limited to ``wells``, or to the table or exports at ``input_path``, overwrites only those wells in
    the pyramid.
    """
    if pyramid_path and (input_path or wells):
        raise ValueError("To store some wells anew, name the pyramid as output_dir")
    if pyramid_path:
        pyramid = Pyramid(spark, pyramid_path)
    else:
        readings, target_wells = load_input(spark, data_dir, input_path, wells)
        points = _build_chart_points(readings)
        folder = resolve_output_folder(spark, output_dir, "chart_pyramid")
        is_partial = input_path or wells
        pyramid = (
            Pyramid(spark, folder).replace(points, target_wells)
            if is_partial
            else Pyramid.build(points, folder)
        )
    requests = load_table(
        spark,
        request_path or table_path(data_dir, "zoom_requests"),
        get_table_ddl("zoom_requests"),
    )
    return pyramid.envelopes(requests, max_buckets)


@releases_work_tables
def upload_chart_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    max_buckets: int = 200,
    output_dir: str | None = None,
) -> DataFrame:
    """Like `zoom_chart_envelope`, but for each well's latest upload. Flow rate is estimated if the upload has none.

    Reruns into the same ``output_dir`` are incremental: only wells with a newer file are parsed and written,
    unless the rate model has changed. A well whose latest file has no timestamped lines returns no rows.
    """
    folder = resolve_output_folder(spark, output_dir, "upload_pyramid")
    pyramid = Pyramid(spark, folder)
    processed_uploads = BatchTable(
        spark, f"{folder}/charted", StructType.fromDDL(_CHARTED), ["well"]
    )
    model_fingerprint = lit(
        fingerprint_files(
            list_table_files(spark, table_path(data_dir, "rate_examples"))
        )
    ).cast("bigint")
    uploads = filter_accepted_uploads(read_table(spark, data_dir, "uploads")).drop(
        "prod_csv"
    )
    new_uploads = materialise(
        get_newer_uploads(
            uploads,
            processed_uploads.read().filter(col("model") == model_fingerprint),
            "well",
        )
    )
    if not (pyramid.is_built() and new_uploads.isEmpty()):
        readings = backfill_rate(
            materialise(sensor_files.parse_readings(new_uploads)),
            build_rate_model(spark, data_dir),
        )
        pyramid.replace(_build_chart_points(materialise(readings)), new_uploads)
        processed_uploads.write(
            max(processed_uploads.batches(), default=-1) + 1,
            new_uploads.withColumn("model", model_fingerprint),
        )
    return pyramid.envelopes(read_table(spark, data_dir, "zoom_requests"), max_buckets)


def estimate_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and estimated pressure and rate of each timestamped reading, for comparison charts."""
    readings = read_readings(spark, data_dir).withColumn(
        "reported_rate", col("virtual_rate")
    )
    estimated = with_pressure_and_rate_estimates(
        readings,
        build_pressure_model(spark, data_dir),
        build_rate_model(spark, data_dir),
    )
    return estimated.filter(col("reading_time").isNotNull()).select(
        *READING_ID_COLUMNS,
        "discharge_psi",
        "pressure_estimate",
        col("reported_rate").alias("virtual_rate"),
        "rate_estimate",
    )


def _build_chart_points(readings: DataFrame) -> DataFrame:
    rates = readings.unpivot(
        ["well", "reading_time"], "virtual_rate", "series", "value"
    )
    slopes = window_slopes(readings).unpivot(
        ["well", "window_start"], list(SLOPES), "series", "value"
    )
    return rates.union(slopes).withColumnRenamed("reading_time", "time")
