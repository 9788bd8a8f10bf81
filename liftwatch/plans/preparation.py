"""Jobs that impute and scale the readings, with one output row per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftwatch.functions.numbers import count_true
from liftwatch.functions.times import calendar_fields
from liftwatch.models.neighbours import PRESSURE_FEATURES
from liftwatch.operators.filling import (
    fill_gaps,
    impute_with_well_mean,
    with_well_means,
)
from liftwatch.operators.rolling import with_rolling_statistics
from liftwatch.operators.statistics import with_zscores
from liftwatch.operators.timeline import Timeline
from liftwatch.schema import CHANNELS, READING_ID_COLUMNS
from liftwatch.sources.tables import read_readings

OVERVIEW_CHANNELS = ("amps", "frequency", "intake_psi", "motor_temp", "vibration")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in every channel with the well's last non-null value."""
    return (
        Timeline.of(read_readings(spark, data_dir))
        .fill_forward(*CHANNELS)
        .rows.select(*READING_ID_COLUMNS, *CHANNELS)
    )


def model_input_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls for scoring with the well's channel mean, or 0 if the channel is all null for that well."""
    return with_well_means(read_readings(spark, data_dir), CHANNELS).select(
        "reading_id",
        "well",
        *(impute_with_well_mean(name).alias(name) for name in CHANNELS),
        count_true(col(name).isNull() for name in CHANNELS).alias("n_imputed"),
    )


def rolling_features(
    spark: SparkSession, data_dir: str, *, n_readings: int = 24
) -> DataFrame:
    """Build the pressure model's features: imputed channels, calendar fields, and rolling means and standard deviations."""
    readings = read_readings(spark, data_dir).select(
        *READING_ID_COLUMNS, *PRESSURE_FEATURES
    )
    filled = fill_gaps(Timeline.of(readings), PRESSURE_FEATURES)
    return with_rolling_statistics(filled, PRESSURE_FEATURES, n_readings).rows.select(
        "reading_id",
        "well",
        *(
            field.alias(name)
            for name, field in calendar_fields(col("reading_time")).items()
        ),
        *(
            name + suffix
            for name in PRESSURE_FEATURES
            for suffix in ("", f"_mean_{n_readings}", f"_std_{n_readings}")
        ),
    )


def channel_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-well z-scores for the five overview channels so they can be charted on one scale."""
    timestamped_readings = read_readings(spark, data_dir).filter(
        col("reading_time").isNotNull()
    )
    return with_zscores(timestamped_readings, OVERVIEW_CHANNELS).select(
        *READING_ID_COLUMNS, *(f"{name}_z" for name in OVERVIEW_CHANNELS)
    )
