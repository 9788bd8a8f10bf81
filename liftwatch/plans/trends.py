"""Jobs that compute rates of change for the sensor channels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftwatch.operators import half_hours
from liftwatch.operators.trends import (
    compute_point_slopes,
    compute_rolling_slopes,
    smoothed_slopes,
)
from liftwatch.schema import READING_ID_COLUMNS
from liftwatch.sources.tables import read_readings


def window_slopes_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second slopes of seven channels for each well and half-hour window with readings."""
    return half_hours.window_slopes(read_readings(spark, data_dir))


def window_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether any gauge value changed in each half-hour window, to detect flatlined sensors."""
    variation_counts = half_hours.summarise(
        read_readings(spark, data_dir), half_hours.count_varying_channels()
    )
    return variation_counts.withColumn("has_variation", col("n_varying") > 0)


def rolling_slope(
    spark: SparkSession,
    data_dir: str,
    *,
    channel: str = "virtual_rate",
    n_readings: int = 3,
) -> DataFrame:
    """Compute a channel's rolling slope at each reading, fitted over the last ``n_readings`` readings."""
    return compute_rolling_slopes(
        read_readings(spark, data_dir), channel, n_readings
    ).select(*READING_ID_COLUMNS, "slope")


def rate_point_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flow rate change per minute between consecutive readings."""
    point_slopes = compute_point_slopes(read_readings(spark, data_dir), "virtual_rate")
    return point_slopes.rows.select(*READING_ID_COLUMNS, "gap_minutes", "point_slope")


def rate_smoothed_slope(
    spark: SparkSession, data_dir: str, *, span_minutes: int = 30
) -> DataFrame:
    """Compute the flow rate change per minute, smoothed over each well's typical reading count in ``span_minutes``."""
    return smoothed_slopes(
        read_readings(spark, data_dir), "virtual_rate", timedelta(minutes=span_minutes)
    )
