"""Extract each well's site names from its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from liftwatch.operators.timeline import Timeline
from liftwatch.sources.storage import materialise


def site_names(readings: DataFrame) -> DataFrame:
    """Return each well's distinct site names, numbered in ``identity_no`` by first occurrence."""
    numbered_df = (
        Timeline.of(
            materialise(_get_first_site_occurrences(readings)), order=["first_id"]
        )
        .numbered("identity_no")
        .rows
    )
    return numbered_df.select("well", "site_name", col("identity_no").cast("int"))


def get_first_site_names(readings: DataFrame) -> DataFrame:
    """Return each well's first site name, under which its other files are stored."""
    return (
        _get_first_site_occurrences(readings)
        .groupBy("well")
        .agg(min_by("site_name", "first_id").alias("site_name"))
    )


def _get_first_site_occurrences(readings: DataFrame) -> DataFrame:
    readings_with_site = readings.filter(col("site_name").isNotNull())
    return readings_with_site.groupBy("well", "site_name").agg(
        F.min("reading_id").alias("first_id")
    )
