"""Jobs that profile the readings: value ranges, missing values and sampling intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, to_date

from liftwatch.functions.times import MICROS_PER_MINUTE
from liftwatch.operators import statistics
from liftwatch.operators.trends import compute_median_gaps, compute_reading_gaps
from liftwatch.schema import CHANNELS
from liftwatch.sources.tables import read_readings


def fleet_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's fleet-wide count, mean, standard deviation, min and max as a single row."""
    return statistics.compute_summary_statistics(read_readings(spark, data_dir))


def well_statistics(
    spark: SparkSession, data_dir: str, *, group: str = "well"
) -> DataFrame:
    """Compute each channel's count, mean, standard deviation, min and max, grouped by well or another column."""
    return statistics.compute_summary_statistics(read_readings(spark, data_dir), group)


def channel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels of each well are complete, partially null or entirely null."""
    return statistics.compute_null_profile(read_readings(spark, data_dir), CHANNELS)


def channel_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical operating range per well and channel using approximate quantiles, which are robust to outliers."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return statistics.compute_approximate_quantiles(
        read_readings(spark, data_dir), CHANNELS, quantiles
    )


def median_reading_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's observed sampling interval as the exact median time between readings."""
    medians = compute_median_gaps(compute_reading_gaps(read_readings(spark, data_dir)))
    minutes = col("median") / MICROS_PER_MINUTE
    return medians.select(
        "well", col("n").alias("n_gaps"), minutes.alias("median_minutes")
    )


def median_interval_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median sampling interval per well and day to detect loggers that slow down."""
    gaps = compute_reading_gaps(read_readings(spark, data_dir)).filter(
        col("gap_minutes").isNotNull()
    )
    return gaps.groupBy("well", to_date("reading_time").alias("reading_date")).agg(
        count("*").alias("n_gaps"),
        percentile_approx("gap_minutes", 0.5, statistics.QUANTILE_ACCURACY).alias(
            "median_minutes"
        ),
    )
