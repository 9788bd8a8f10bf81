"""Jobs that estimate pressure and flow rate for every reading, imputing missing values with per-well means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwatch.models import estimates, scoring
from liftwatch.models.neighbours import build_pressure_model, build_rate_model
from liftwatch.operators.half_hours import window_slopes
from liftwatch.schema import HALF_HOUR_KEY, READING_ID_COLUMNS
from liftwatch.sources.storage import materialise
from liftwatch.sources.tables import read_readings


def rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an estimated flow rate only for wells that report none, using zero while the pump is stopped."""
    backfilled = estimates.backfill_rate(
        read_readings(spark, data_dir), build_rate_model(spark, data_dir)
    )
    return backfilled.select("reading_id", "well", "virtual_rate", "estimated")


def rate_from_estimated_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the pressure and rate models so wells without a discharge gauge get a rate from estimated pressure."""
    models = build_pressure_model(spark, data_dir), build_rate_model(spark, data_dir)
    estimated = estimates.with_chained_rate_estimate(
        read_readings(spark, data_dir), *models
    )
    return estimated.select(
        "reading_id", "well", "pressure_estimated", "discharge_psi", "rate_estimate"
    )


def estimate_error_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics against the reported values, per well."""
    models = build_pressure_model(spark, data_dir), build_rate_model(spark, data_dir)
    return estimates.compute_estimate_errors(read_readings(spark, data_dir), *models)


def stored_model_scoring(
    spark: SparkSession, data_dir: str, *, model_path: str, on_slopes: bool = False
) -> DataFrame:
    """Score all readings with a user-supplied saved model: a Spark ML pipeline or a pickled estimator.

    Set ``on_slopes`` to score each half-hour window on its slopes instead, e.g. for a failure classifier.
    """
    readings = read_readings(spark, data_dir)
    if on_slopes:
        return scoring.score(
            materialise(window_slopes(readings)), model_path, keep=HALF_HOUR_KEY
        )
    return scoring.score(readings, model_path, keep=READING_ID_COLUMNS)
