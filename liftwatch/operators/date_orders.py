"""Parse free-form timestamps, given only whether each file's dates are day-first or month-first.

Unlike `time_layouts`, this supports mixed formats within a file, e.g. when a spreadsheet omits the time at midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, equal_null, lit, struct, when

from liftwatch.functions.free_times import (
    timestamp_from_fields,
    extract_timestamp_fields,
)
from liftwatch.operators.columns import evaluate_once
from liftwatch.operators.joins import join_lookup_table
from liftwatch.sources.storage import materialise

VOTE, MONTH_FIRST, DAY_FIRST = DATE_ORDERS = ("vote", "month_first", "day_first")


def vote(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Infer each file's date order: ``day_first`` is true if more ``time_text`` values parse that way.

    Ties go to the order with the shorter time span: 3/4, 4/4 and 5/4 are read as three days in April
    rather than the fourth of three months. If the spans are also equal, month-first is used. In both
    cases the file is flagged ``in_doubt``, unless the two orders produce the same timestamps.

    Also returns ``n_times``, ``n_unreadable``, ``first_time`` and ``last_time`` for each file.
    Only counts and min/max are needed, so each task shuffles one row per file regardless of file size.
    """
    timestamps = {
        order: timestamp_from_fields(col("_fields"), lit(order == DAY_FIRST))
        for order in (MONTH_FIRST, DAY_FIRST)
    }
    by_file = (
        _with_time_fields(lines.select(*file_key, "time_text"))
        .withColumns(timestamps)
        .groupBy(*file_key)
    )
    differs = bool_or(~equal_null(MONTH_FIRST, DAY_FIRST)).alias("differs")
    file_stats = by_file.agg(
        count("time_text").alias("n_times"),
        differs,
        *map(_aggregate_date_order, timestamps),
    )

    mdy_stats = col(MONTH_FIRST)
    dmy_stats = col(DAY_FIRST)
    is_tied = dmy_stats["n"] == mdy_stats["n"]
    is_dmy_span_shorter = (dmy_stats["n"] > 0) & (
        dmy_stats["last"] - dmy_stats["first"] < mdy_stats["last"] - mdy_stats["first"]
    )
    day_first = (dmy_stats["n"] > mdy_stats["n"]) | (is_tied & is_dmy_span_shorter)
    selected_stats = when(day_first, dmy_stats).otherwise(mdy_stats)
    return file_stats.select(
        *file_key,
        day_first.alias("day_first"),
        (is_tied & col("differs")).alias("in_doubt"),
        "n_times",
        (col("n_times") - selected_stats["n"]).alias("n_unreadable"),
        selected_stats["first"].alias("first_time"),
        selected_stats["last"].alias("last_time"),
    )


def parse_times(
    lines: DataFrame, file_key: Sequence[str], date_order: str = VOTE
) -> DataFrame:
    """Parse ``time_text`` into ``reading_time``, using the given date order or inferring it per file."""
    if date_order not in DATE_ORDERS:
        raise ValueError(
            f"Unknown date order {date_order!r}; choose from {', '.join(DATE_ORDERS)}"
        )
    if date_order == VOTE:
        file_orders = materialise(
            vote(lines, file_key).select(
                *file_key, col("day_first").alias("_day_first")
            )
        )
        lines_with_order = join_lookup_table(lines, file_orders, file_key, "inner")
    else:
        lines_with_order = lines.withColumn("_day_first", lit(date_order == DAY_FIRST))
    timestamp = timestamp_from_fields(col("_fields"), col("_day_first"))
    return _with_time_fields(lines_with_order).select(
        *lines.columns, timestamp.alias("reading_time")
    )


def _with_time_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "_fields", evaluate_once(extract_timestamp_fields(col("time_text")))
    )


def _aggregate_date_order(order: str) -> Column:
    return struct(
        count(order).alias("n"), F.min(order).alias("first"), F.max(order).alias("last")
    ).alias(order)
