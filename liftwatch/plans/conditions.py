"""Jobs that report the output of each rule and of the classifier separately, per half-hour window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from liftwatch.models.estimates import classify_half_hours
from liftwatch.models.neighbours import build_failure_model
from liftwatch.operators import half_hours, rules
from liftwatch.operators.labels import (
    enrich_status_codes,
    deduplicate_labels,
    join_labels,
)
from liftwatch.operators.production import with_watercut
from liftwatch.schema import HALF_HOUR_KEY
from liftwatch.sources.storage import materialise
from liftwatch.sources.tables import read_readings, read_table


def shut_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the main job's shut-in rule on the measured values, with a flag for each condition."""
    summary = half_hours.summarise(
        read_readings(spark, data_dir),
        *half_hours.channel_means(),
        *half_hours.slopes(),
    )
    return summary.select(
        *HALF_HOUR_KEY,
        *(flag.alias(name) for name, flag in rules.shut_in_conditions().items()),
    )


def watercut_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the reported daily water cut to each half-hour window of readings, and flag days with 100% water cut."""
    windows = half_hours.summarise(read_readings(spark, data_dir)).select(
        *HALF_HOUR_KEY
    )
    daily_production = read_table(spark, data_dir, "daily_production")
    return with_watercut(windows, daily_production).withColumn(
        "full_watercut", rules.is_full_watercut()
    )


def window_failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's prediction and votes per half-hour, before any rule overrides or suppresses it."""
    enriched = enrich_status_codes(
        _predict_failure_classes(spark, data_dir),
        read_table(spark, data_dir, "status_codes"),
    )
    return enriched.select(*HALF_HOUR_KEY, "prediction", "status", "votes")


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of classifier predictions against the statuses logged by engineers."""
    labels = deduplicate_labels(read_table(spark, data_dir, "status_log"))
    labelled = join_labels(_predict_failure_classes(spark, data_dir), labels)
    counts = labelled.groupBy(col("status").alias("logged_status"), "prediction").agg(
        count("*").alias("n_windows")
    )
    return counts.withColumn(
        "share",
        col("n_windows") / F.sum("n_windows").over(Window.partitionBy("logged_status")),
    )


def _predict_failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    slopes = materialise(half_hours.window_slopes(read_readings(spark, data_dir)))
    return classify_half_hours(slopes, build_failure_model(spark, data_dir))
