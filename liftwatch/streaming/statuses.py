"""Build the three-hour report from a stream of half-hour statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from liftwatch.functions.times import DAY, timestamp_ntz_lit, interval
from liftwatch.operators import blocks
from liftwatch.operators.joins import join_lookup_table
from liftwatch.schema import BLOCK_KEY
from liftwatch.sources.batch_table import BatchTable
from liftwatch.streaming.live import LiveTable

_REPORT_SCHEMA = "well string, group_start timestamp_ntz, dominant_status string, non_running_count bigint"


def live_report(log: DataFrame, folder: str) -> LiveTable:
    """Maintain each well's dominant status per block. Tie-breaks use the whole day, so changed days are recomputed."""
    changes_df = blocks.tally(log)
    counts_table = BatchTable(
        log.sparkSession, f"{folder}/tally", changes_df.schema, (*BLOCK_KEY, "status")
    )
    report_table = BatchTable(
        log.sparkSession,
        f"{folder}/table",
        StructType.fromDDL(_REPORT_SCHEMA),
        BLOCK_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(batch_id, batch_df)
        affected_df = counts_table.read(
            narrow=lambda df: _filter_to_changed_days(
                df, counts_table.read_last_batch()
            )
        )
        report_table.write(batch_id, blocks.build_report_from_counts(affected_df))

    return LiveTable(
        changes_df,
        folder,
        process_batch,
        [counts_table, report_table],
        report_table.read,
    )


def _filter_to_changed_days(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Filter stored rows to the changed (well, day) pairs. The date range predicate lets the scan skip older files."""
    start = col("group_start")
    day = to_date("group_start")
    min_day, max_day = changes_df.agg(F.min(day), F.max(day)).first()
    if min_day is None:
        return stored_df.limit(0)
    in_range_df = stored_df.filter(
        (start >= timestamp_ntz_lit(min_day))
        & (start < timestamp_ntz_lit(max_day) + interval(DAY))
    )
    changed_days_df = changes_df.select("well", day.alias("day")).distinct()
    return join_lookup_table(
        in_range_df.withColumn("day", day),
        changed_days_df,
        ["well", "day"],
        "left_semi",
    )
