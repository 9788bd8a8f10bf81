"""Jobs that relate the fleet's half-hour trends to known statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, sqrt

from liftwatch.functions.numbers import ZERO_TOLERANCE
from liftwatch.models.clustering import cluster_slopes
from liftwatch.models.finder import DISTANCE_COLUMN, KnnQuery
from liftwatch.models.neighbours import N_NEIGHBOURS
from liftwatch.models.search import with_neighbours
from liftwatch.operators.columns import explode_variants
from liftwatch.operators.half_hours import window_slopes
from liftwatch.operators.labels import (
    deduplicate_labels,
    join_labels,
    get_unambiguous_labels,
)
from liftwatch.operators.medians import exact_median
from liftwatch.schema import HALF_HOUR_KEY, SLOPES, TREND_CHANNELS
from liftwatch.sources.storage import materialise
from liftwatch.sources.tables import read_readings, read_table


def status_slope_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median slope and the counts of rising and falling windows per logged status and channel."""
    labels = deduplicate_labels(read_table(spark, data_dir, "status_log"))
    labelled_slopes = join_labels(window_slopes(read_readings(spark, data_dir)), labels)
    unpivot_expr = explode_variants(
        "channel", {name: {"slope": col(f"{name}_slope")} for name in TREND_CHANNELS}
    )
    slope = col("slope")
    return exact_median(
        labelled_slopes.select("status", unpivot_expr).filter(slope.isNotNull()),
        ["status", "channel"],
        "slope",
        n_rising=slope > ZERO_TOLERANCE,
        n_falling=slope < -ZERO_TOLERANCE,
    ).withColumnsRenamed({"n": "n_windows", "median": "median_slope"})


def slope_pattern_clusters(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Run k-means on the half-hour slopes, initialised from the labelled class centroids, to measure pattern drift."""
    slopes = window_slopes(read_readings(spark, data_dir))
    return cluster_slopes(
        slopes, read_table(spark, data_dir, "failure_examples"), iterations
    )


def similar_windows(
    spark: SparkSession, data_dir: str, *, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Find the nearest labelled neighbours from other wells for each half-hour window with no null slopes."""
    labels = get_unambiguous_labels(read_table(spark, data_dir, "status_log"))
    complete_slopes = window_slopes(read_readings(spark, data_dir)).dropna(
        subset=SLOPES
    )
    windows = materialise(join_labels(complete_slopes, labels, "left"))
    query = KnnQuery(SLOPES, n_neighbours, order=HALF_HOUR_KEY, apart="well")
    knn_results = with_neighbours(
        windows,
        windows.dropna(subset="status"),
        query,
        [*HALF_HOUR_KEY, "status", DISTANCE_COLUMN],
    )
    # With a non-outer explode, Spark would add a filter for empty arrays and evaluate the search twice.
    exploded = knn_results.select(
        *HALF_HOUR_KEY, posexplode_outer("neighbours").alias("place", "neighbour")
    )
    return exploded.dropna(subset="place").select(
        *HALF_HOUR_KEY,
        (col("place") + 1).alias("neighbour_rank"),
        col("neighbour.well").alias("neighbour_well"),
        col("neighbour.window_start").alias("neighbour_start"),
        col("neighbour.status").alias("neighbour_status"),
        sqrt(col("neighbour")[DISTANCE_COLUMN]).alias("distance"),
    )
