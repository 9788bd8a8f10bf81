"""Descriptive channel statistics, each computed in a single aggregation with fixed-size state per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from liftwatch.operators.columns import (
    get_measure_columns,
    explode_variants,
    require_columns,
)
from liftwatch.operators.joins import with_well_aggregates

STATISTICS = {
    "count": count,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def compute_summary_statistics(
    df: DataFrame, group_column: str | None = None
) -> DataFrame:
    """Compute ``<column>_<statistic>`` for every measure, grouped by ``group_column`` or as a single global row."""
    keys = [] if group_column is None else [group_column]
    require_columns(df, *keys)
    return df.groupBy(*keys).agg(
        *(
            aggregate(f"`{name}`").alias(f"{name}_{statistic}")
            for name in get_measure_columns(df)
            for statistic, aggregate in STATISTICS.items()
        )
    )


def compute_null_profile(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Count null values per well and channel."""
    counts = {
        name: {"n_readings": count("*"), "n_missing": count("*") - count(name)}
        for name in channels
    }
    flags = {
        "any_missing": col("n_missing") > 0,
        "all_missing": col("n_missing") == col("n_readings"),
    }
    return (
        readings.groupBy("well")
        .agg(explode_variants("channel", counts))
        .withColumns(flags)
    )


def compute_approximate_quantiles(
    readings: DataFrame, channels: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the non-null count ``n`` and the named quantiles per well and channel, omitting all-null channels."""
    probabilities = list(quantiles.values())
    sketches = {
        name: {
            "n": count(name),
            "estimates": percentile_approx(name, probabilities, QUANTILE_ACCURACY),
        }
        for name in channels
    }
    estimates = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    channel_stats = readings.groupBy("well").agg(explode_variants("channel", sketches))
    return channel_stats.filter(col("n") > 0).select("well", "channel", "n", *estimates)


def with_zscores(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add per-well z-scores as ``<column>_z``. A constant column has a z-score of 0."""
    readings_with_stats = with_well_aggregates(
        readings,
        *(avg(name).alias(f"_mean_{name}") for name in columns),
        *(
            when(F.min(name) < F.max(name), stddev_samp(name)).alias(f"_std_{name}")
            for name in columns
        ),
    )

    def compute_zscore(name: str) -> Column:
        zscore = try_divide(col(name) - col(f"_mean_{name}"), f"_std_{name}")
        return when(col(name).isNotNull(), coalesce(zscore, lit(0.0))).alias(
            f"{name}_z"
        )

    return readings_with_stats.select(*readings.columns, *map(compute_zscore, columns))
