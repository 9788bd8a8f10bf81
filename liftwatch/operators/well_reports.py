"""Build one event report row per well in a single pass over its three-hour blocks.

Both aggregations include the well in their grouping key, so blocks already partitioned by well need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from liftwatch.functions.numbers import map_values
from liftwatch.functions.times import time_text
from liftwatch.operators.events import event_label, summary_text
from liftwatch.statuses import RUNNING, SUMMARY_LINES


def build_well_reports(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks into one report row per well.

    Each row has ``n_statuses``, ``blocks``, ``event_labels``, ``shares``, ``daily_events`` and ``summary_text``.
    """
    block = struct(
        time_text(col("group_start")).alias("group_start"),
        "dominant_status",
        "non_running_count",
    )
    event = when(
        col("dominant_status") != RUNNING,
        struct("group_start", event_label(), "dominant_status"),
    )
    daily_df = blocks.groupBy("well", "event_date").agg(
        F.sum("n_windows").alias("n_statuses"),
        _collect_sorted(block).alias("blocks"),
        _collect_sorted(event).alias("events"),
    )

    n_events = size("events").cast("bigint")
    top_status = get(_rank_statuses(col("events.dominant_status")), 0).status.alias(
        "status"
    )
    daily_summary = struct(
        col("event_date").cast("string").alias("event_date"),
        n_events.alias("n_events"),
        top_status,
    )
    by_well = daily_df.withColumn("of_day", when(n_events > 0, daily_summary)).groupBy(
        "well"
    )
    wells_df = by_well.agg(
        F.sum("n_statuses").alias("n_statuses"),
        *(
            flatten(_collect_sorted(struct("event_date", name))[name]).alias(name)
            for name in ("blocks", "events")
        ),
        _collect_sorted(col("of_day")).alias("daily_events"),
    )

    def compute_share(entry: Column) -> Column:
        return struct(
            entry.status.alias("dominant_status"),
            entry.n.alias("n_blocks"),
            (100 * entry.n / size("blocks")).alias("percent_all"),
            when(entry.status != RUNNING, 100 * entry.n / n_events).alias(
                "percent_non_running"
            ),
        )

    summary_lines = array_compact(
        transform("ranked", lambda entry: map_values(entry.status, SUMMARY_LINES))
    )
    return wells_df.withColumn(
        "ranked", _rank_statuses(col("blocks.dominant_status"))
    ).select(
        "well",
        "n_statuses",
        "blocks",
        col("events.label").alias("event_labels"),
        transform("ranked", compute_share).alias("shares"),
        "daily_events",
        when(n_events > 0, summary_text(summary_lines)).alias("summary_text"),
    )


def _collect_sorted(column: Column) -> Column:
    return sort_array(collect_list(column))


def _rank_statuses(statuses: Column) -> Column:
    """Rank each distinct ``status`` in an array by descending count ``n``, breaking ties by first occurrence."""

    def build_rank_entry(status: Column, index: Column) -> Column:
        n = (size(statuses) - size(array_remove(statuses, status))).cast("bigint")
        return struct(
            (-n).alias("rarity"),
            index.alias("place"),
            status.alias("status"),
            n.alias("n"),
        )

    return sort_array(transform(array_distinct(statuses), build_rank_entry))
