"""Reports on three-hour blocks. An event is a block whose dominant status isn't Running."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    right,
    row_number,
    session_window,
    size,
    sort_array,
    struct,
    when,
)

from liftwatch.functions.numbers import map_values
from liftwatch.functions.times import BLOCK, time_text, whole_seconds
from liftwatch.operators.blocks import leader
from liftwatch.statuses import RUNNING, SUMMARY_HEADING, SUMMARY_LINES


def events(blocks: DataFrame) -> DataFrame:
    return blocks.filter(col("dominant_status") != RUNNING)


def event_label() -> Column:
    """A block's ``label``, such as ``2025-03-30 03:00:00–06:00:00: Low PI``."""
    start = time_text(col("group_start"))
    end = right(time_text(col("group_end")), lit(8))
    return concat(start, lit("–"), end, lit(": "), "dominant_status").alias("label")


def summary_text(lines: Column) -> Column:
    """Join an array of recommendations under the summary heading, or return an empty string if there are none."""
    return when(
        size(lines) > 0, concat_ws("\n", lit(SUMMARY_HEADING), lines)
    ).otherwise("")


def get_labelled_events(blocks: DataFrame) -> DataFrame:
    """Return each event with its `event_label`."""
    return events(blocks).select(
        "well", "group_start", "group_end", "dominant_status", event_label()
    )


def summarise_daily_events(blocks: DataFrame) -> DataFrame:
    """Return the event count and most frequent status per well and day with events. Ties go to the earliest status."""
    top_status = leader("dominant_status", -col("n_blocks"), col("first_block"))
    by_day = _count_statuses(events(blocks), "well", "event_date").groupBy(
        "well", "event_date"
    )
    return by_day.agg(F.sum("n_blocks").alias("n_events"), top_status.alias("status"))


def compute_status_distribution(blocks: DataFrame) -> DataFrame:
    """Compute each status's percentage of a well's blocks and of its events, ranked by frequency."""
    well_window = Window.partitionBy("well")
    n_blocks = col("n_blocks")
    n_events = when(col("dominant_status") != RUNNING, n_blocks)
    return _count_statuses(blocks, "well").select(
        "well",
        "dominant_status",
        n_blocks,
        (100 * n_blocks / F.sum(n_blocks).over(well_window)).alias("percent_all"),
        (100 * n_events / F.sum(n_events).over(well_window)).alias(
            "percent_non_running"
        ),
        row_number()
        .over(well_window.orderBy(n_blocks.desc(), "first_block"))
        .alias("status_rank"),
    )


def summarise_recommendations(blocks: DataFrame) -> DataFrame:
    """Build ``summary_text`` for each well with events, listing recommendations by descending status frequency."""
    line = map_values(col("dominant_status"), SUMMARY_LINES)
    sortable_line = when(
        line.isNotNull(), struct(-col("n_blocks"), "first_block", line.alias("line"))
    )
    text = summary_text(sort_array(collect_list(sortable_line)).line)
    return (
        _count_statuses(events(blocks), "well")
        .groupBy("well")
        .agg(text.alias("summary_text"))
    )


def sessionise_events(blocks: DataFrame) -> DataFrame:
    """Group consecutive events with the same status into sessions. A missing block ends the session."""
    session = session_window("group_start", f"{whole_seconds(BLOCK)} seconds").alias(
        "episode"
    )
    episodes = (
        events(blocks)
        .groupBy("well", "dominant_status", session)
        .agg(count("*").alias("n_blocks"))
    )
    return episodes.select(
        "well",
        col("episode.start").alias("episode_start"),
        col("episode.end").alias("episode_end"),
        col("dominant_status").alias("status"),
        "n_blocks",
    )


def rank_wells_by_events(blocks: DataFrame, n_wells: int) -> DataFrame:
    """Return each day's top ``n_wells`` wells by event count. Each task shuffles only its local top N per day."""
    daily_counts = blocks.groupBy("well", "event_date").agg(
        count_if(col("dominant_status") != RUNNING).alias("n_events"),
        F.sum("non_running_count").alias("non_running_count"),
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("n_events"), desc("non_running_count"), "well"
    )
    return (
        daily_counts.filter(col("n_events") > 0)
        .withColumn("attention_rank", row_number().over(rank_window))
        .filter(col("attention_rank") <= n_wells)
        .select("event_date", "attention_rank", "well", "n_events", "non_running_count")
    )


def _count_statuses(blocks: DataFrame, *keys: str) -> DataFrame:
    by_status = blocks.groupBy(*keys, "dominant_status")
    return by_status.agg(
        count("*").alias("n_blocks"), F.min("group_start").alias("first_block")
    )
