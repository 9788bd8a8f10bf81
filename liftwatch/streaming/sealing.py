"""Finalized half-hour window means, published once and never updated.

Spark's watermark is global, so one well with clock skew would close the windows of all other wells. This
module instead derives a per-well watermark from ``clock``, the well's maximum event time. State is a stored
table of partial aggregates. Each batch carries forward only the open windows, which keeps the state bounded.

Readings are never sorted. They are pre-aggregated by window, and the IDs in those aggregates identify the
reading that finalized each window. Only windows with a reading after that one are re-aggregated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    try_divide,
    when,
)

from liftwatch.functions.times import (
    HALF_HOUR,
    timestamp_ntz_lit,
    interval,
    intervals_between,
)
from liftwatch.operators.columns import nullify_non_finite
from liftwatch.operators.half_hours import with_half_hour_window
from liftwatch.operators.joins import filter_by_keys, join_lookup_table
from liftwatch.schema import CHANNELS, HALF_HOUR_KEY
from liftwatch.sources.batch_table import BatchTable
from liftwatch.sources.storage import materialise
from liftwatch.streaming.live import LiveTable

GRACE_PERIOD = timedelta(minutes=10)
# A reading with a null ID is treated as the last in its batch.
_MAX_ID = 2**63 - 1


def live_sealed_half_hours(
    readings: DataFrame, folder: str, grace: timedelta = GRACE_PERIOD
) -> LiveTable:
    """Publish each half-hour window once its well's event time is ``grace`` past the window end.

    Late readings go to a side output. Batches must be ordered by ``reading_id``, the arrival order.
    """
    spark = readings.sparkSession
    is_finalized = col("clock") >= col("window_start") + interval(HALF_HOUR + grace)
    template_df = _compute_partial_aggregates(with_half_hour_window(readings))
    state_table = BatchTable(
        spark, f"{folder}/state", template_df.schema, replaces_all=True
    )
    output_table = BatchTable(
        spark, f"{folder}/table", _compute_means(template_df).schema
    )
    late_table = late_readings(readings, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_windows_df = state_table.read(before=batch_id).filter(~is_finalized)
        windowed_df = with_half_hour_window(batch_df).withColumn(
            "arrival", coalesce("reading_id", lit(_MAX_ID))
        )
        batch_agg_df = materialise(
            _compute_partial_aggregates(windowed_df, *_arrival_aggregates(grace))
        )
        candidate_windows_df = materialise(
            _find_possibly_late_windows(
                batch_agg_df, _max_event_time_per_well(open_windows_df), grace
            )
        )
        prefiltered_df = materialise(
            filter_by_keys(
                windowed_df, candidate_windows_df, HALF_HOUR_KEY, exactly=False
            )
        )
        possibly_late_df = join_lookup_table(
            prefiltered_df, candidate_windows_df, HALF_HOUR_KEY, "inner"
        )
        is_late = (is_finalized | (col("arrival") > col("sealed_by"))).eqNullSafe(True)
        late_table.write(batch_id, possibly_late_df.filter(is_late))

        on_time_agg_df = join_lookup_table(
            batch_agg_df.select(*template_df.columns),
            candidate_windows_df,
            HALF_HOUR_KEY,
            "left_anti",
        )
        merged_df = on_time_agg_df.unionByName(
            _merge_partial_aggregates(
                _compute_partial_aggregates(
                    possibly_late_df.filter(~is_late)
                ).unionByName(open_windows_df)
            )
        )
        max_times_df = materialise(
            _max_event_time_per_well(
                batch_agg_df.unionByName(open_windows_df, allowMissingColumns=True)
            )
        )
        windows_df = join_lookup_table(merged_df.drop("clock"), max_times_df, ["well"])
        state_table.write(batch_id, windows_df.filter(~is_finalized))
        output_table.write(batch_id, _compute_means(windows_df.filter(is_finalized)))

    return LiveTable(
        readings, folder, process_batch, [output_table, late_table], output_table.read
    )


def late_readings(readings: DataFrame, folder: str) -> BatchTable:
    """Return the side output table of raw readings that arrived after their window was finalized."""
    return BatchTable(readings.sparkSession, f"{folder}/late_readings", readings.schema)


def _max_event_time_per_well(df: DataFrame) -> DataFrame:
    return df.groupBy("well").agg(F.max("clock").alias("clock"))


def _compute_partial_aggregates(
    readings: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    by_window = nullify_non_finite(readings).groupBy(*HALF_HOUR_KEY)
    return by_window.agg(
        F.max("reading_time").alias("clock"),
        count("*").alias("n_readings"),
        *(F.sum(name).alias(f"sum_{name}") for name in CHANNELS),
        *(count(name).alias(f"n_{name}") for name in CHANNELS),
        *extra_aggregates,
    )


def _arrival_aggregates(grace: timedelta) -> list[Column]:
    """Return aggregates for a window's first and last arrival, and its first past an earlier window's grace period."""
    is_past_grace = col("offset") >= grace % HALF_HOUR // timedelta(microseconds=1)
    return [
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
        F.min(when(is_past_grace, col("arrival"))).alias("first_past_grace"),
    ]


def _find_possibly_late_windows(
    batch_agg_df: DataFrame, max_times_df: DataFrame, grace: timedelta
) -> DataFrame:
    """Find windows that have a reading after their finalizing one (``sealed_by``) or start at or before ``clock``.

    The window function processes at most 48 rows per well and day, regardless of the sampling rate.
    """
    window_index = intervals_between(
        timestamp_ntz_lit("1970-01-01"), col("window_start"), HALF_HOUR
    )
    window_spec = Window.partitionBy("well").orderBy(desc("step"))

    def min_over_later_windows(name: str, min_offset: int) -> Column:
        return F.min(name).over(
            window_spec.rangeBetween(Window.unboundedPreceding, -min_offset)
        )

    deadline_offset = grace // HALF_HOUR + 1
    sealed_by = least(
        min_over_later_windows("first_past_grace", deadline_offset),
        min_over_later_windows("first", deadline_offset + 1),
    )
    windows_df = join_lookup_table(
        batch_agg_df.withColumn("step", window_index)
        .withColumn("sealed_by", sealed_by)
        .drop("clock"),
        max_times_df,
        ["well"],
    )
    is_possibly_late = (col("last") > col("sealed_by")) | (
        col("window_start") <= col("clock")
    )
    return windows_df.filter(is_possibly_late).select(
        *HALF_HOUR_KEY, "sealed_by", "clock"
    )


def _merge_partial_aggregates(agg_df: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in agg_df.columns
        if name not in (*HALF_HOUR_KEY, "clock")
    )
    return agg_df.groupBy(*HALF_HOUR_KEY).agg(F.max("clock").alias("clock"), *totals)


def _compute_means(agg_df: DataFrame) -> DataFrame:
    means = (try_divide(f"sum_{name}", f"n_{name}").alias(name) for name in CHANNELS)
    return agg_df.select(*HALF_HOUR_KEY, "n_readings", *means)
