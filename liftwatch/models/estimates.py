"""Apply the models to readings and half-hour windows, imputing missing features with per-well means.

Each function computes the well means that it needs in one pass, before any model runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, when

from liftwatch.models.neighbours import NeighbourModel
from liftwatch.models.scoring import StoredModel
from liftwatch.operators.columns import explode_variants
from liftwatch.operators.filling import (
    impute_with_well_mean,
    is_all_null_for_well,
    with_well_means,
    drop_well_means,
)
from liftwatch.operators.rules import is_drive_stopped_or_missing, is_drive_stopped

PRESSURE_MODEL = "discharge_pressure"
RATE_MODEL = "virtual_rate"
ESTIMATE_COLUMNS = {PRESSURE_MODEL: "pressure_estimate", RATE_MODEL: "rate_estimate"}

Model = NeighbourModel | StoredModel


def with_pressure_and_rate_estimates(
    readings: DataFrame,
    pressure: Model,
    rate: Model,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``pressure_estimate`` and ``rate_estimate``, and backfill ``virtual_rate`` as `backfill_rate` does.

    ``repartition`` may shuffle the rows. It is applied before the models so that its sampling doesn't run them.
    """
    df = with_well_means(
        readings, [*pressure.features, *rate.features, "virtual_rate"], repartition
    )
    df = _apply_model(
        _apply_model(df, pressure, "pressure_estimate"), rate, "rate_estimate"
    )
    return drop_well_means(df.withColumn("virtual_rate", _backfilled_rate()))


def backfill_pressure(
    readings: DataFrame,
    pressure: NeighbourModel,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Estimate ``discharge_psi`` for wells that never measured it, and flag them as ``estimated``."""
    is_missing = is_all_null_for_well("discharge_psi")
    df = with_well_means(readings, [*pressure.features, "discharge_psi"], repartition)
    updates = {
        "discharge_psi": coalesce("discharge_psi", "estimate"),
        "estimated": is_missing,
    }
    return drop_well_means(
        _apply_model(df, pressure, "estimate", is_missing).withColumns(updates)
    ).drop("estimate")


def backfill_rate(readings: DataFrame, rate: NeighbourModel) -> DataFrame:
    """Estimate ``virtual_rate`` for wells that never report it (0 while the pump is stopped), and flag them."""
    is_missing = is_all_null_for_well("virtual_rate")
    df = with_well_means(readings, [*rate.features, "virtual_rate"])
    df = _apply_model(
        df, rate, "rate_estimate", is_missing & ~is_drive_stopped_or_missing()
    )
    return df.withColumn("virtual_rate", _backfilled_rate()).select(
        *readings.columns, is_missing.alias("estimated")
    )


def with_chained_rate_estimate(
    readings: DataFrame, pressure: NeighbourModel, rate: NeighbourModel
) -> DataFrame:
    """Add ``rate_estimate``, using the estimated discharge pressure for wells without a gauge."""
    is_missing = is_all_null_for_well("discharge_psi")
    df = with_well_means(
        readings, [*pressure.features, *rate.features, "discharge_psi"]
    )
    df = _apply_model(df, pressure, "pressure_estimate", is_missing)
    df = df.withColumn(
        "discharge_psi",
        coalesce("pressure_estimate", impute_with_well_mean("discharge_psi")),
    )
    df = _apply_model(df, rate, "rate_estimate")
    return df.select(
        *readings.columns, is_missing.alias("pressure_estimated"), "rate_estimate"
    )


def estimate_rate_per_reading(
    readings: DataFrame, rate: NeighbourModel, output_col: str
) -> DataFrame:
    """Estimate each reading's rate without imputation: 0 if the drive is stopped, else null if a feature is missing."""
    estimated = rate.estimate(
        readings,
        [col(feature) for feature in rate.features],
        output_col,
        ~is_drive_stopped(),
    )
    return estimated.withColumn(
        output_col, when(is_drive_stopped(), 0.0).otherwise(col(output_col))
    )


def compute_estimate_errors(
    readings: DataFrame, pressure: NeighbourModel, rate: NeighbourModel
) -> DataFrame:
    """Compute the count, bias, MAE and RMSE of the estimates against reported values, per well and model."""
    df = with_well_means(readings, [*pressure.features, *rate.features])
    metrics = {}
    for name, model, target in (
        (PRESSURE_MODEL, pressure, "discharge_psi"),
        (RATE_MODEL, rate, "virtual_rate"),
    ):
        df = _apply_model(df, model, ESTIMATE_COLUMNS[name], col(target).isNotNull())
        error = col(ESTIMATE_COLUMNS[name]) - col(target)
        metrics[name] = {
            "n": count(error),
            "bias": avg(error),
            "mae": avg(F.abs(error)),
            "rmse": sqrt(avg(error * error)),
        }
    return (
        df.groupBy("well").agg(explode_variants("model", metrics)).filter(col("n") > 0)
    )


def classify_half_hours(
    half_hours: DataFrame, failure: Model, override: Column | None = None
) -> DataFrame:
    """Add ``prediction`` and ``votes`` from the slopes. A non-null rule-based ``override`` takes precedence."""
    override = lit(None) if override is None else override
    df = with_well_means(half_hours, failure.features).withColumn(
        "_override", override.cast("int")
    )
    df = failure.classify(
        df,
        [impute_with_well_mean(name) for name in failure.features],
        col("_override").isNull(),
    )
    return df.select(
        *half_hours.columns,
        coalesce("_override", "prediction").alias("prediction"),
        "votes",
    )


def _apply_model(
    df: DataFrame, model: Model, output_col: str, where: Column | None = None
) -> DataFrame:
    return model.estimate(
        df,
        [impute_with_well_mean(feature) for feature in model.features],
        output_col,
        where,
    )


def _backfilled_rate() -> Column:
    estimate = when(is_drive_stopped_or_missing(), 0.0).otherwise(col("rate_estimate"))
    return when(is_all_null_for_well("virtual_rate"), estimate).otherwise(
        col("virtual_rate")
    )
