"""K-means on half-hour slopes, initialised from the labelled failure classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    stddev_samp,
)

from liftwatch.schema import SLOPES, TREND_CHANNELS

# Scaled slopes are clipped to this many standard deviations so that outliers don't distort the centroids.
SCALED_LIMIT = 3.0

Centroids = dict[int, list[float]]


def cluster_slopes(
    slopes: DataFrame, examples: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return one row per failure code with its cluster size at the last iteration and its final centroid.

    Spark ML's k-means doesn't accept initial centroids. Each iteration here is one aggregation over the
    cached points, which yields a single row per class.
    """
    stddevs = examples.agg(*(stddev_samp(name) for name in SLOPES)).first()
    scaled = [
        greatest(
            least(col(name) / (stddev or 1.0), lit(SCALED_LIMIT)), lit(-SCALED_LIMIT)
        ).alias(name)
        for name, stddev in zip(SLOPES, stddevs)
    ]
    centroids, _ = _compute_centroids(
        examples.select(col("failure").alias("code"), *scaled)
    )
    sizes = {}
    points = slopes.dropna(subset=SLOPES).select(*scaled).persist()
    try:
        for _ in range(iterations):
            new_centroids, sizes = _compute_centroids(
                _assign_clusters(points, centroids)
            )
            if centroids | new_centroids == centroids:
                break
            centroids |= new_centroids
    finally:
        points.unpersist()

    schema = ", ".join(
        [
            "cluster_code int",
            "n_windows bigint",
            *(f"{name}_centre double" for name in TREND_CHANNELS),
        ]
    )
    clusters = [
        (code, sizes.get(code, 0), *centroid) for code, centroid in centroids.items()
    ]
    return slopes.sparkSession.createDataFrame(clusters, schema)


def _compute_centroids(assigned: DataFrame) -> tuple[Centroids, dict[int, int]]:
    centroid = array(*map(avg, SLOPES)).alias("centre")
    clusters = assigned.groupBy("code").agg(centroid, count("*").alias("n")).collect()
    return {row.code: row.centre for row in clusters}, {
        row.code: row.n for row in clusters
    }


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``code`` of the nearest centroid, breaking ties by the smallest code."""
    codes = sorted(centroids)
    distances = (
        " + ".join(
            f"pow({name} - {x!r}D, 2D)" for name, x in zip(SLOPES, centroids[code])
        )
        for code in codes
    )
    nearest = array_position("distances", array_min("distances")).cast("int")
    with_distances = points.withColumn("distances", array(*map(expr, distances)))
    return with_distances.withColumn("code", element_at(lit(codes), nearest))
