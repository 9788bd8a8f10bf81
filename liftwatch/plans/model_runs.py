"""Single-model jobs that sort and forward-fill each well's readings, then score them with one model.

``input_path`` and ``wells`` select the readings, as in the main job. Channels missing from the input
are filled with default values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftwatch.functions.numbers import or_zero
from liftwatch.models.estimates import PRESSURE_MODEL, RATE_MODEL
from liftwatch.models.neighbours import (
    NeighbourModel,
    build_failure_model,
    build_pressure_model,
    build_rate_model,
)
from liftwatch.operators.filling import fill_gaps
from liftwatch.operators.timeline import Timeline
from liftwatch.operators.trends import smoothed_slopes
from liftwatch.schema import DEFAULT_VALUES, READING_ID_COLUMNS, TREND_CHANNELS
from liftwatch.sources.job_input import load_input
from liftwatch.sources.storage import materialise, releases_work_tables


def pressure_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
) -> DataFrame:
    """Estimate the discharge pressure of every reading."""
    return _predict_pressures(
        load_input(spark, data_dir, input_path, wells, DEFAULT_VALUES).readings,
        data_dir,
    )


def rate_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
) -> DataFrame:
    """Estimate the flow rate of every reading, with no special handling for stopped pumps."""
    return _predict_rates(
        load_input(spark, data_dir, input_path, wells, DEFAULT_VALUES).readings,
        data_dir,
    )


def failure_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
) -> DataFrame:
    """Classify every reading using channel values in place of slope features, without rule-based overrides."""
    return _predict_failures(
        load_input(spark, data_dir, input_path, wells, DEFAULT_VALUES).readings,
        data_dir,
    )


def slope_model_run(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    wells: Sequence[str] = (),
) -> DataFrame:
    """Compute the smoothed per-minute slope of the estimated rate, giving a trend even for wells that report no rate.

    Readings with a null timestamp have no adjacent readings to compare with, so their slope is 0.
    """
    return _predict_slopes(
        load_input(spark, data_dir, input_path, wells, DEFAULT_VALUES).readings,
        data_dir,
    )


def _predict_pressures(readings: DataFrame, model_dir: str) -> DataFrame:
    return _run_regression_model(
        readings, build_pressure_model(readings.sparkSession, model_dir)
    )


def _predict_rates(readings: DataFrame, model_dir: str) -> DataFrame:
    return _run_regression_model(
        readings, build_rate_model(readings.sparkSession, model_dir)
    )


@releases_work_tables
def _predict_failures(readings: DataFrame, model_dir: str) -> DataFrame:
    model = build_failure_model(readings.sparkSession, model_dir)
    return model.classify(*_fill_model_inputs(readings, TREND_CHANNELS)).select(
        *READING_ID_COLUMNS, "prediction"
    )


@releases_work_tables
def _predict_slopes(readings: DataFrame, model_dir: str) -> DataFrame:
    rates = materialise(_predict_rates(readings, model_dir))
    slopes = smoothed_slopes(rates, "prediction").select(
        *READING_ID_COLUMNS, col("smoothed_slope").alias("prediction")
    )
    return slopes.union(
        rates.filter(col("reading_time").isNull()).select(*READING_ID_COLUMNS, lit(0.0))
    )


# Each function takes cleaned readings and the directory of training examples.
SINGLE_MODELS = {
    PRESSURE_MODEL: _predict_pressures,
    RATE_MODEL: _predict_rates,
    "slope": _predict_slopes,
    "failure_prediction": _predict_failures,
}


def _fill_model_inputs(
    readings: DataFrame, channels: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    filled = fill_gaps(
        Timeline.of(readings.select(*READING_ID_COLUMNS, *channels)), channels
    )
    return filled.rows, [or_zero(col(name)) for name in channels]


@releases_work_tables
def _run_regression_model(readings: DataFrame, model: NeighbourModel) -> DataFrame:
    return model.estimate(
        *_fill_model_inputs(readings, model.features), "prediction"
    ).select(*READING_ID_COLUMNS, "prediction")
