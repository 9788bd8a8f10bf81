"""Half-hourly means and slopes for every numeric column in a file.

The input is in long format, one row per cell, so files need no known or shared schema. Column types are inferred
from numeric and text counts computed in the same half-hourly aggregation, so the cells are scanned only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, posexplode

from liftwatch.functions.cells import parse_number
from liftwatch.functions.times import HALF_HOUR
from liftwatch.operators import half_hours
from liftwatch.operators.joins import join_lookup_table
from liftwatch.operators.resampling import grid

COLUMN_KEY = ("well", "column_no")
# Common markers for a missing value, which type inference ignores.
NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null")


def summarise_cells(cells: DataFrame) -> DataFrame:
    """Aggregate cells by well, column and half-hour window.

    ``n_values``, ``mean_value`` and ``slope`` describe the numeric cells. ``n_texts`` counts the
    non-numeric cells, excluding missing values.
    """
    parsed_df = half_hours.with_half_hour_window(cells).withColumn(
        "value", parse_number(col("cell"))
    )
    [slope] = half_hours.slopes(["value"])
    return parsed_df.groupBy(*COLUMN_KEY, "window_start").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        slope.alias("slope"),
        count_if(col("value").isNull() & ~col("cell").isin(*NULL_MARKERS)).alias(
            "n_texts"
        ),
    )


def infer_types(files: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per column in each file's ``header``, with ``is_numeric`` set if ``n_numbers > n_texts``."""
    headers = files.select("well", posexplode("header").alias("place", "header"))
    columns = headers.select("well", (col("place") + 1).alias("column_no"), "header")
    totals = summary.groupBy(*COLUMN_KEY).agg(
        F.sum("n_values").alias("n_numbers"), F.sum("n_texts").alias("n_texts")
    )
    column_counts = columns.join(totals, list(COLUMN_KEY), "left").fillna(
        0, ["n_numbers", "n_texts"]
    )
    return column_counts.withColumn("is_numeric", col("n_numbers") > col("n_texts"))


def get_numeric_trends(summary: DataFrame, column_types: DataFrame) -> DataFrame:
    """Filter the summary to numeric columns and add each column's ``header``."""
    numeric_df = join_lookup_table(
        summary, _get_numeric_columns(column_types), COLUMN_KEY, "inner"
    )
    return numeric_df.select(
        *COLUMN_KEY, "window_start", "header", "n_values", "mean_value", "slope"
    )


def build_mean_grid(trends: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return each numeric column's mean for every half-hour in its well's time range, or null for empty windows."""
    time_grid = grid(trends, HALF_HOUR, time="window_start", bucket="window_start")
    column_grid = join_lookup_table(
        time_grid, _get_numeric_columns(column_types), ["well"], "inner"
    )
    join_keys = [*COLUMN_KEY, "window_start"]
    return column_grid.join(trends.select(*join_keys, "mean_value"), join_keys, "left")


def _get_numeric_columns(column_types: DataFrame) -> DataFrame:
    return column_types.filter("is_numeric").select(*COLUMN_KEY, "header")
