"""Three rules for determining a well's dominant status in a three-hour block.

Each rule starts from counts per well, block and status, so duplicate log rows are aggregated before any
shuffle and no later step needs more than one day of one well. Rows from the status store, identified by
their ``n_rows`` column, are already partitioned by well and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when

from liftwatch.functions.numbers import map_values
from liftwatch.functions.times import BLOCK, floor_time, interval
from liftwatch.operators.labels import count_log_rows, filter_valid_log_rows
from liftwatch.schema import BLOCK_KEY, N_ROWS
from liftwatch.statuses import RUNNING, SEVERITY, SHUT_IN


def by_report_rule(log: DataFrame) -> DataFrame:
    """Return each block's most frequent status.

    Ties are broken by higher daily count, then higher severity, then earlier first occurrence that day.
    """
    return build_report_from_counts(tally(log), is_by_well=N_ROWS in log.columns).drop(
        "n_windows"
    )


def build_report_from_counts(
    counts: DataFrame, *, is_by_well: bool = False
) -> DataFrame:
    """Apply the logic of `by_report_rule` to the output of `tally`, including each block's ``n_windows``.

    Set ``is_by_well`` to skip the shuffle when ``counts`` is already partitioned by well.
    """
    severity = map_values(col("status"), SEVERITY, 0)
    blocks = (
        _with_day_totals(counts, is_by_well)
        .groupBy(*BLOCK_KEY, "event_date")
        .agg(
            leader(
                "status", -col("n"), -col("day_n"), -severity, col("day_first_seen")
            ).alias("dominant_status"),
            _count_rows_where(col("status") != RUNNING).alias("non_running_count"),
            F.sum("n").alias("n_windows"),
        )
    )
    return blocks.select(
        *BLOCK_KEY,
        _group_end(),
        "event_date",
        "dominant_status",
        "non_running_count",
        "n_windows",
    )


def by_plain_rule(log: DataFrame) -> DataFrame:
    """Return each block's most frequent status and its count, ``n_dominant``. Ties go to the earliest in the block."""
    dominant = leader("status", -col("n"), col("first_seen"))
    blocks = (
        tally(log)
        .groupBy(*BLOCK_KEY)
        .agg(dominant.alias("dominant_status"), F.max("n").alias("n_dominant"))
    )
    return blocks.select(*BLOCK_KEY, _group_end(), "dominant_status", "n_dominant")


def by_majority_rule(log: DataFrame) -> DataFrame:
    """Return each block's dominant status by majority.

    A block is Shut-in if more than half of its rows are. Otherwise it takes the most frequent problem
    status if there are at least as many problem rows as Running rows, and Running if not.
    """
    status = col("status")
    is_problem = ~status.isin(RUNNING, SHUT_IN)
    top_problem = leader(
        "status", ~is_problem, -col("n"), -col("day_n"), col("first_seen")
    )
    dominant = (
        when(2 * _count_rows_where(status == SHUT_IN) > F.sum("n"), SHUT_IN)
        .when(
            _count_rows_where(is_problem) >= _count_rows_where(status == RUNNING),
            top_problem,
        )
        .otherwise(RUNNING)
    )
    blocks = _with_day_totals(tally(log), N_ROWS in log.columns).groupBy(
        *BLOCK_KEY, "event_date"
    )
    return blocks.agg(
        F.sum("n").alias("n_windows"), dominant.alias("dominant_status")
    ).drop("event_date")


def leader(col_name: str, *order: Column) -> Column:
    """Return an aggregate that picks the first ``col_name`` value by ``order``, breaking ties by code point."""
    return F.min(struct(*order, col(col_name).alias("leader"))).leader


def tally(log: DataFrame) -> DataFrame:
    """Aggregate the log by well, block and status into a row count ``n`` and earliest time ``first_seen``."""
    blocks_df = filter_valid_log_rows(log).withColumn(
        "group_start", floor_time("window_start", BLOCK)
    )
    n = count_log_rows(log)
    return blocks_df.groupBy(*BLOCK_KEY, "status").agg(
        n.alias("n"), F.min("window_start").alias("first_seen")
    )


def _with_day_totals(counts: DataFrame, is_by_well: bool = False) -> DataFrame:
    """Add the daily count and first occurrence for each well and status.

    Later aggregations within the day reuse the partitioning by well and day, so at most one shuffle is needed.
    """
    window = Window.partitionBy("well", "event_date", "status")
    dated_df = counts.withColumn("event_date", to_date("group_start"))
    df = dated_df if is_by_well else dated_df.repartition("well", "event_date")
    return df.withColumns(
        {
            "day_n": F.sum("n").over(window),
            "day_first_seen": F.min("first_seen").over(window),
        }
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def _group_end() -> Column:
    return (col("group_start") + interval(BLOCK)).alias("group_end")
