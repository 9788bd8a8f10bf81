"""Gaps and slopes across consecutive readings. Readings with a null timestamp are skipped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    last,
    lit,
    sequence,
    try_divide,
    when,
)

from liftwatch.functions.numbers import finite, or_zero, sum_of
from liftwatch.functions.times import (
    HALF_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    whole_seconds,
)
from liftwatch.operators.columns import explode_variants, require_columns
from liftwatch.operators.joins import join_lookup_table
from liftwatch.operators.medians import exact_median
from liftwatch.operators.timeline import Timeline
from liftwatch.schema import READING_ID_COLUMNS
from liftwatch.settings import SEGMENT_ROWS, TASK_ROWS, estimate_num_partitions
from liftwatch.sources.storage import materialise, releases_work_tables

# A change across a longer gap between readings is not treated as a trend.
MAX_GAP_MINUTES = 1440


def compute_reading_gaps(readings: DataFrame) -> DataFrame:
    """Add ``gap_micros`` and ``gap_minutes`` since the well's previous reading (null for its first reading)."""
    return _build_lagged_timeline(readings).rows


def compute_median_gaps(gaps: DataFrame) -> DataFrame:
    """Return each well's gap count ``n`` and exact ``median`` gap in microseconds."""
    return exact_median(gaps, ["well"], "gap_micros")


def compute_point_slopes(readings: DataFrame, channel: str) -> Timeline:
    """Add ``point_slope``, the change per minute since the previous reading (0 if undefined or the gap is too long)."""
    gap = col("gap_minutes")
    delta = col(channel) - col(f"previous_{channel}")
    slope = or_zero(finite(when((gap > 0) & (gap <= MAX_GAP_MINUTES), delta / gap)))
    return _build_lagged_timeline(readings, channel).with_columns(
        {"point_slope": slope}
    )


@releases_work_tables
def smoothed_slopes(
    readings: DataFrame, channel: str, span: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute ``smoothed_slope``, the centred moving average of ``k`` point slopes, zero-padded at both ends.

    ``k`` is the number of the well's median gaps that fit into ``span``; a median of 0 is treated as one minute.
    """
    numbered = compute_point_slopes(readings, channel).numbered("place").rows
    point_slopes = materialise(
        numbered.select(*READING_ID_COLUMNS, "place", "gap_micros", "point_slope")
    )
    window_sizes = materialise(
        _compute_window_sizes(point_slopes, whole_seconds(span) * MICROS_PER_SECOND)
    )
    max_window_size = window_sizes.agg(F.max("k")).first()[0] or 0
    tile_size = SEGMENT_ROWS.of(readings.sparkSession)
    joined = join_lookup_table(point_slopes, window_sizes, ["well"])
    sums = _compute_centred_sums(
        joined.filter(col("k") <= tile_size),
        "point_slope",
        tile_size,
        point_slopes.count(),
    )
    if max_window_size > tile_size:
        sums = sums.union(
            _compute_wide_centred_sums(
                joined.filter(col("k") > tile_size), "point_slope", max_window_size
            )
        )
    return sums.select(
        *READING_ID_COLUMNS, "k", (col("sum") / col("k")).alias("smoothed_slope")
    )


def compute_rolling_slopes(
    readings: DataFrame, channel: str, n_readings: int = 3
) -> DataFrame:
    """Add ``slope``, the least-squares change per second over a trailing window of ``n_readings`` readings.

    The slope is 0 until a well has ``n_readings``, and null if a value is missing or all timestamps are equal.
    Without a ``reading_time`` column, rows are ordered by ``reading_id`` and the slope is per reading.
    """
    if n_readings < 2:
        raise ValueError("A slope needs at least two readings")
    require_columns(readings, channel)
    has_time_column = "reading_time" in readings.columns

    def with_offsets(df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add lagged times and values relative to the current reading, keeping sums small to preserve precision."""
        columns = {
            "_is_early": F.lag("reading_id", n_readings - 1).over(window).isNull()
        }
        for lag in range(1, n_readings):
            seconds = (
                F.lag("micros", lag).over(window) - col("micros")
            ) / MICROS_PER_SECOND
            columns[f"_x{lag}"] = seconds if has_time_column else lit(-float(lag))
            columns[f"_y{lag}"] = F.lag(channel, lag).over(window) - col(channel)
        return df.withColumns(columns)

    xs, ys = ([col(f"_{axis}{lag}") for lag in range(1, n_readings)] for axis in "xy")
    ss_xy = sum_of(x * y for x, y in zip(xs, ys)) - sum_of(xs) * sum_of(ys) / n_readings
    ss_xx = sum_of(x * x for x in xs) - sum_of(xs) * sum_of(xs) / n_readings
    slope = when(col("_is_early"), 0.0).otherwise(try_divide(ss_xy, ss_xx))
    timeline = (
        _build_timeline(readings)
        if has_time_column
        else Timeline.of(readings, order=["reading_id"])
    )
    return timeline.look_back(n_readings - 1, with_offsets).rows.select(
        *readings.columns, slope.alias("slope")
    )


def _build_timeline(readings: DataFrame) -> Timeline:
    timestamped = readings.filter(col("reading_time").isNotNull())
    return Timeline.of(
        timestamped.withColumn("micros", epoch_micros(col("reading_time")))
    )


def _build_lagged_timeline(readings: DataFrame, *channels: str) -> Timeline:
    def with_lagged_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"previous_{name}": F.lag(name).over(window)
                for name in ("micros", *channels)
            }
        )

    gap = col("micros") - col("previous_micros")
    gap_cols = {"gap_micros": gap, "gap_minutes": gap / MICROS_PER_MINUTE}
    return (
        _build_timeline(readings)
        .look_back(1, with_lagged_columns)
        .with_columns(gap_cols)
    )


def _compute_window_sizes(gaps: DataFrame, span_micros: int) -> DataFrame:
    """Compute each well's window size ``k``. Gaps are bucketed by ``floor(span / gap)``, which has low cardinality.

    If the two middle gaps fall in different buckets, they are the maximum of one and the minimum of the next.
    If they share a bucket, any gap in that bucket gives the same ``k`` as their mean.
    """
    gap = col("gap_micros")
    well_window = Window.partitionBy("well")
    buckets = gaps.groupBy("well", floor(try_divide(lit(span_micros), gap))).agg(
        count(gap).alias("copies"),
        F.min(gap).alias("shortest"),
        F.max(gap).alias("longest"),
    )
    totals = {
        "up_to": F.sum("copies").over(well_window.orderBy("shortest")),
        "n": F.sum("copies").over(well_window),
    }
    lower = F.min(when(2 * col("up_to") >= col("n"), col("longest")))
    upper = F.min(when(2 * col("up_to") > col("n"), col("shortest")))
    median_gap = when(lower + upper == 0, MICROS_PER_MINUTE).otherwise(
        (lower + upper) / 2
    )
    k = greatest(floor(span_micros / median_gap), lit(1))
    return buckets.withColumns(totals).groupBy("well").agg(k.alias("k"))


def _compute_centred_sums(
    df: DataFrame, value_col: str, tile_size: int, n_rows: int
) -> DataFrame:
    """Compute the ``sum`` of ``k`` values centred on each ``place``; ``k`` varies by well, up to ``tile_size``.

    Rows are split into runs of ``k``. Any ``k`` consecutive rows are a suffix of one run plus a prefix of
    the next, so one running sum in each direction covers every window without the precision loss of
    subtracting large cumulative sums. Window frame bounds must be constant, so both endpoints are looked
    up on a scaled index where ``k`` rows always span the same range. Each well is shuffled once, in tiles,
    and only rows within half a frame of a tile boundary are replicated to the adjacent tile.
    """
    k, row_index = col("k"), col("place") - 1
    first_target = greatest(row_index - floor((k - 1) / 2), lit(0))
    last_target = row_index + floor(k / 2) + 1
    tiles = explode(
        sequence(floor(first_target / tile_size), floor(last_target / tile_size))
    )
    half_frame = 2 * tile_size
    scaled_index = (row_index - col("tile") * tile_size) * (2 * half_frame) / k
    partition_args = (
        [estimate_num_partitions(df.sparkSession, n_rows)]
        if n_rows > TASK_ROWS.of(df.sparkSession)
        else []
    )
    tiled = df.withColumn("tile", tiles).repartition(*partition_args, "well", "tile")
    tiled = tiled.withColumns({"run": floor(row_index / k), "scaled": scaled_index})

    run_window = Window.partitionBy("well", "tile", "run")
    prefix_sum = F.sum(value_col).over(
        run_window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_sum = F.sum(value_col).over(
        run_window.orderBy(desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_value_at(offset: int, name: str) -> Column:
        tile_window = Window.partitionBy("well", "tile").orderBy("scaled")
        return last(name).over(
            tile_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    before_frame = -half_frame - 1
    frame_end = half_frame - 1
    next_run_sum = when(
        ~get_value_at(frame_end, "run").eqNullSafe(get_value_at(before_frame, "run")),
        get_value_at(frame_end, "up_to"),
    )
    total = or_zero(get_value_at(before_frame, "after")) + or_zero(next_run_sum)
    summed = tiled.withColumns({"up_to": prefix_sum, "after": suffix_sum}).withColumn(
        "sum", total
    )
    return summed.filter(col("tile") == floor(row_index / tile_size)).select(
        *READING_ID_COLUMNS, k, "sum"
    )


def _compute_wide_centred_sums(
    df: DataFrame, value_col: str, max_window_size: int
) -> DataFrame:
    """Variant of `_compute_centred_sums` for high-frequency data, where a single run may be too large for a task.

    Each value contributes to ``k`` consecutive rows: from some offset to the end of one run, and from the start
    of the next run up to but excluding that offset. It is replicated to both, and a `Timeline` sums each run.
    """
    k, row_number = col("k"), col("place")
    last_target = row_number + floor(k / 2)
    roles = {
        "from": {"run": floor(last_target / k) - 1, "offset": last_target % k + 1},
        "until": {"run": floor(last_target / k), "offset": last_target % k},
        "wanted": {"run": floor(row_number / k), "offset": row_number % k},
    }
    entries = df.select(
        *READING_ID_COLUMNS, k, value_col, explode_variants("role", roles)
    ).withColumn("backwards", -col("offset"))

    def add_running_sum(entries: DataFrame, role: str, order_col: str) -> DataFrame:
        # "wanted" sorts alphabetically after the other roles, so its sum includes the values at its own offset.
        timeline = Timeline.of(
            entries,
            keys=["well", "run"],
            order=[order_col, "role"],
            at_most=len(roles) * max_window_size,
        )
        return timeline.running_sum(
            **{f"sum_{role}": when(col("role") == role, col(value_col)).otherwise(0.0)}
        ).rows

    summed = add_running_sum(
        add_running_sum(entries, "from", "offset"), "until", "backwards"
    ).filter(col("role") == "wanted")
    return summed.select(
        *READING_ID_COLUMNS, k, (col("sum_from") + col("sum_until")).alias("sum")
    )
