"""Summarise each well over half-hour tumbling windows in a single, streaming-compatible aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_sxx,
    regr_sxy,
    when,
)

from liftwatch.functions.numbers import count_true
from liftwatch.functions.times import HALF_HOUR, MICROS_PER_SECOND, floor_time
from liftwatch.schema import CHANNELS, HALF_HOUR_KEY, TREND_CHANNELS

MIN_READINGS_FOR_TREND = 2
# Any variation in these channels indicates that the downhole sensor is working.
VARYING_CHANNELS = (
    "intake_psi",
    "discharge_psi",
    "intake_temp",
    "motor_temp",
    "vibration",
    "virtual_rate",
)

# Squared deviations of two distinct timestamps sum to at least 0.5 square microseconds; less is rounding error.
_MIN_TIME_SPREAD = 0.25


def with_half_hour_window(readings: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``offset`` (microseconds since the window start) to timestamped readings."""
    offset = ((col("reading_time") - col("window_start")) * MICROS_PER_SECOND).cast(
        "bigint"
    )
    windowed_df = readings.withColumn(
        "window_start", floor_time("reading_time", HALF_HOUR)
    )
    return windowed_df.withColumn("offset", offset.cast("double"))


def summarise(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_readings`` and the given aggregates per well and non-empty half-hour window."""
    return (
        with_half_hour_window(readings)
        .groupBy(*HALF_HOUR_KEY)
        .agg(count("*").alias("n_readings"), *aggregates)
    )


def channel_means(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Return a mean aggregate for each channel, aliased to the channel name."""
    return [avg(channel).alias(channel) for channel in channels]


def slopes(channels: Sequence[str] = TREND_CHANNELS) -> list[Column]:
    """Return least-squares slopes per second as ``<channel>_slope``, null without values at two distinct times."""

    def compute_slope(channel: str) -> Column:
        sxx = regr_sxx(channel, "offset")
        return when(
            sxx > _MIN_TIME_SPREAD,
            regr_sxy(channel, "offset") / sxx * MICROS_PER_SECOND,
        )

    return [compute_slope(channel).alias(f"{channel}_slope") for channel in channels]


def count_varying_channels() -> Column:
    """Count the gauge channels with at least two distinct values, as ``n_varying``."""
    varying_flags = (
        coalesce(F.min(channel) < F.max(channel), lit(False))
        for channel in VARYING_CHANNELS
    )
    return count_true(varying_flags).alias("n_varying")


def window_slopes(readings: DataFrame) -> DataFrame:
    """Compute the seven channel slopes for every non-empty half-hour window."""
    return summarise(readings, *slopes()).drop("n_readings")


def has_enough_readings() -> Column:
    return col("n_readings") >= MIN_READINGS_FOR_TREND
