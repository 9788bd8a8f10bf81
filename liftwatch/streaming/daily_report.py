"""Build the three-hour event report directly from streaming readings, keeping state only for open days.

Two aggregations are chained under one event-time watermark. The first holds partial aggregates for open
half-hour windows and emits each when it closes. The second collects up to 48 closed windows per well and open
day, since breaking ties within a block requires the whole day. Spark evicts the state of both as it emits.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.types import StructType

from liftwatch.functions.numbers import or_zero
from liftwatch.functions.times import (
    HALF_HOUR,
    MICROS_PER_SECOND,
    timestamp_ntz_lit,
    micros_between,
    whole_seconds,
)
from liftwatch.models.neighbours import NeighbourModel
from liftwatch.operators import blocks, half_hours
from liftwatch.operators.columns import nullify_non_finite
from liftwatch.operators.rules import DRIVE_CHANNELS, GAUGE_CHANNELS, shut_in_conditions
from liftwatch.schema import SLOPES
from liftwatch.sources.batch_table import BatchTable
from liftwatch.statuses import LOW_PI, LOW_PI_CODE, RUNNING, SHUT_IN
from liftwatch.streaming.live import LiveTable
from liftwatch.streaming.sealing import GRACE_PERIOD

_REPORT_SCHEMA = (
    "well string, group_start timestamp_ntz, group_end timestamp_ntz, n_windows bigint, dominant_status string, "
    "non_running_count bigint"
)
# Watermarks need TimestampType and start at the Unix epoch. Measuring from this origin keeps all event times after it.
_ORIGIN = "0001-01-01"


def live_daily_report(
    readings: DataFrame,
    folder: str,
    failure: NeighbourModel,
    delay: timedelta = GRACE_PERIOD,
) -> LiveTable:
    """Append a day's report blocks for all wells once any well's event time is ``delay`` past the end of that day.

    Readings may arrive up to ``delay`` out of order. Later ones may be dropped and never update a published day.
    """
    report_table = BatchTable(
        readings.sparkSession, f"{folder}/table", StructType.fromDDL(_REPORT_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_df = batch_df.select("well", inline("half_hours"))
        is_shut_in = col("shut_in")
        classified_df = failure.classify(
            windows_df, [or_zero(col(name)) for name in failure.features], ~is_shut_in
        )
        status = (
            when(is_shut_in, SHUT_IN)
            .when(col("prediction") == LOW_PI_CODE, LOW_PI)
            .otherwise(RUNNING)
        )
        report_table.write(
            batch_id,
            blocks.build_report_from_counts(
                blocks.tally(classified_df.withColumn("status", status))
            ),
        )

    return LiveTable(
        _aggregate_finalized_days(readings, delay),
        folder,
        process_batch,
        [report_table],
        report_table.read,
        mode="append",
    )


def _aggregate_finalized_days(readings: DataFrame, delay: timedelta) -> DataFrame:
    if delay < timedelta(0):
        raise ValueError("The allowed delay can't be negative")
    micros = micros_between(timestamp_ntz_lit(_ORIGIN), col("reading_time"))
    offset = (micros % (whole_seconds(HALF_HOUR) * MICROS_PER_SECOND)).cast("double")
    summary_df = (
        nullify_non_finite(readings.dropna(subset="reading_time"))
        .withColumns({"instant": timestamp_micros(micros), "offset": offset})
        .withWatermark("instant", f"{delay // timedelta(milliseconds=1)} milliseconds")
        .groupBy("well", window("instant", f"{whole_seconds(HALF_HOUR)} seconds"))
        .agg(
            *half_hours.channel_means([*DRIVE_CHANNELS, *GAUGE_CHANNELS]),
            *half_hours.slopes(),
        )
    )
    start = timestamp_ntz_lit(_ORIGIN) + unix_seconds("window.start").cast(
        "interval second"
    )
    half_hour = struct(
        start.alias("window_start"),
        shut_in_conditions()["shut_in"].alias("shut_in"),
        *SLOPES,
    )
    by_day = summary_df.select("well", "window", half_hour.alias("half_hour")).groupBy(
        "well", window("window", "1 day")
    )
    return by_day.agg(collect_list("half_hour").alias("half_hours"))
