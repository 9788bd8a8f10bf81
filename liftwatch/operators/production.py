"""Clean daily production sheets, and reconcile sheets and flow tests with sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    min_by,
    to_date,
    when,
)

from liftwatch.functions.cells import parse_number, parse_sheet_date, strip_formatting
from liftwatch.operators.columns import evaluate_once, convert_columns
from liftwatch.operators.joins import salted_join
from liftwatch.schema import PRODUCTION_NUMERIC_COLUMNS
from liftwatch.statuses import SHUT_IN

_DAY_KEY = ["well", "prod_date"]


def clean_production(
    sheets: DataFrame, numeric_columns: Sequence[str] = PRODUCTION_NUMERIC_COLUMNS
) -> DataFrame:
    """Parse the date and the given numeric columns from strings, dropping rows without a valid date."""
    dated_df = sheets.withColumn(
        "prod_date", evaluate_once(parse_sheet_date(col("prod_date")))
    )
    return convert_columns(
        dated_df.dropna(subset="prod_date"),
        numeric_columns,
        strip_formatting,
        parse_number,
    )


def clean_daily_production(sheets: DataFrame, *numeric_columns: str) -> DataFrame:
    """Clean and deduplicate to one row per well and day, keeping the first line's values even if null."""
    by_day = clean_production(sheets, numeric_columns).groupBy(*_DAY_KEY)
    return by_day.agg(
        *(min_by(name, "line_id").alias(name) for name in numeric_columns)
    )


def flag_first_of_day(production: DataFrame) -> DataFrame:
    """Add ``first_of_day``. Joining on the unique line ID avoids skew from dates with many lines."""
    first_lines = production.groupBy(*_DAY_KEY).agg(
        F.min("line_id").alias("line_id"), lit(True).alias("first_of_day")
    )
    return production.join(first_lines.drop(*_DAY_KEY), "line_id", "left").fillna(
        {"first_of_day": False}
    )


def with_watercut(half_hours: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the daily water cut ``wc`` from the raw, string-typed production sheets."""
    return with_daily_watercut(half_hours, clean_daily_production(sheets, "wc"))


def with_daily_watercut(half_hours: DataFrame, watercuts: DataFrame) -> DataFrame:
    """Join ``wc`` on well and ``prod_date``. Each join key has at most 48 half-hours, so there is no skew."""
    dated_df = half_hours.withColumn("prod_date", to_date("window_start"))
    return dated_df.join(watercuts, _DAY_KEY, "left").select(*half_hours.columns, "wc")


def compute_daily_mean_rates(
    readings: DataFrame, date_column: str = "reading_date"
) -> DataFrame:
    """Compute the count and mean of flow rates for each well and day with readings."""
    timestamped_df = readings.filter(col("reading_time").isNotNull())
    return timestamped_df.groupBy(
        "well", to_date("reading_time").alias(date_column)
    ).agg(
        count("virtual_rate").alias("n_values"),
        avg("virtual_rate").alias("mean_virtual_rate"),
    )


def compare_with_flow_tests(readings: DataFrame, flow_tests: DataFrame) -> DataFrame:
    """Join each observed rate to the well's mean virtual rate for that day, dropping tests on days without readings."""
    valid_tests = flow_tests.dropna(subset=["reading_time", "observed_rate"])
    tests = valid_tests.select(
        "log_id", "well", to_date("reading_time").alias("test_date"), "observed_rate"
    )
    joined_df = salted_join(
        tests, compute_daily_mean_rates(readings, "test_date"), ["well", "test_date"]
    )
    return joined_df.select(*tests.columns, "mean_virtual_rate")


def reconcile_production(
    sheets: DataFrame, readings: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Compare each day's reported flow and producing hours with the mean sensor rate and logged downtime."""
    # Use one bit for each of the day's 48 half-hours, so that duplicate log rows count once.
    half_hour_bit = expr(
        "shiftleft(1L, hour(window_start) * 2 + int(minute(window_start) >= 30))"
    )
    shut_in_hours = (
        bit_count(bit_or(when(col("status") == SHUT_IN, half_hour_bit).otherwise(0)))
        / 2
    )
    downtime = status_log.groupBy(
        "well", to_date("window_start").alias("prod_date")
    ).agg(shut_in_hours.alias("shut_in_hours"))
    rate_difference = (col("mean_virtual_rate") - col("gross")).alias("rate_difference")
    return (
        clean_daily_production(sheets, "gross", "time_prod")
        .join(compute_daily_mean_rates(readings, "prod_date"), _DAY_KEY, "left")
        .join(downtime, _DAY_KEY, "left")
        .select(
            *_DAY_KEY,
            "gross",
            "time_prod",
            "mean_virtual_rate",
            rate_difference,
            "shut_in_hours",
        )
    )
