"""Slope chart data: daily series, and the subsets selected by zoom requests.

Data is aggregated to one row per well and day, with at most 48 points and 8 bands. Each request is
joined only to the days it covers, rather than to its well's full history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from liftwatch.functions.times import BLOCK, interval, time_text
from liftwatch.operators.events import events
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.schema import SHORT_CODES, SLOPES
from liftwatch.sources.storage import materialise

_DAY_KEY = ["well", "chart_date"]
# Requests up to this many days are exploded into individual days. A well's longer requests merge into one range.
_MAX_LISTED_DAYS = 62
# Maximum number of wells pushed down as an IN filter, which lets the scan skip other wells' files.
_MAX_LISTED_WELLS = 100
# Sentinel for an open bound: this many days on either side of the Unix epoch covers all four-digit years.
_UNBOUNDED_DAYS = 3_000_000


@dataclass(frozen=True)
class RequestedDays:
    """The wells and whole days needed to serve a set of zoom requests. Days are counted from the Unix epoch."""

    per_well: DataFrame
    few_wells: list[str] | None
    first: int
    last: int

    @classmethod
    def of(cls, requests: DataFrame) -> RequestedDays:
        first_day = coalesce(
            unix_date(to_date(col("zoom_start") - interval(BLOCK))),
            lit(-_UNBOUNDED_DAYS),
        )
        last_day = coalesce(unix_date(to_date("zoom_end")), lit(_UNBOUNDED_DAYS))
        ranges = _with_zoom_range(requests).select(
            "well", first_day.alias("start"), last_day.alias("end")
        )
        is_long = col("end") - col("start") >= _MAX_LISTED_DAYS
        exploded_day = explode_outer(when(~is_long, sequence("start", "end")))
        by_well = (
            ranges.filter(col("start") <= col("end"))
            .withColumn("day", exploded_day)
            .groupBy("well")
        )
        per_well = materialise(
            by_well.agg(
                collect_set("day").alias("_days"),
                F.min(when(is_long, col("start"))).alias("_long_start"),
                F.max(when(is_long, col("end"))).alias("_long_end"),
                F.min("start").alias("_start"),
                F.max("end").alias("_end"),
            )
        )
        n_wells, start, end = per_well.agg(
            count("*"), F.min("_start"), F.max("_end")
        ).first()
        wells = (
            [row.well for row in per_well.select("well").collect()]
            if n_wells <= _MAX_LISTED_WELLS
            else None
        )
        return cls(per_well, wells, start or 0, end or 0)

    def keep(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter ``df`` to the requested wells and days, pushing simple predicates down to the scan."""
        start, end = (
            date_from_unix_date(lit(day)).cast("timestamp_ntz")
            for day in (self.first, self.last + 1)
        )
        filtered_df = df.filter((col(time_col) >= start) & (col(time_col) < end))
        if self.few_wells is not None:
            filtered_df = filtered_df.filter(col("well").isin(self.few_wells))
        day = unix_date(to_date(time_col))
        is_requested = day.between(
            col("_long_start"), col("_long_end")
        ) | array_contains("_days", day)
        return (
            join_lookup_table(filtered_df, self.per_well, ["well"], "inner")
            .filter(is_requested)
            .select(*df.columns)
        )


def build_daily_payloads(slopes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per well and day with readings: ``times``, a parallel array per slope, and event ``bands``."""
    days = _collect_daily_points(slopes).join(
        _collect_daily_bands(blocks), _DAY_KEY, "left"
    )
    return days.select(*_DAY_KEY, *_build_series_columns(col("points"), col("bands")))


def to_chart_documents(payloads: DataFrame) -> DataFrame:
    """Reshape payloads to the schema of the JSON documents that charts load."""
    series = struct(
        *(col(f"{channel}_slope").alias(code) for channel, code in SHORT_CODES.items())
    )
    bands = col("bands").cast("array<struct<start:string,end:string,label:string>>")
    return payloads.select(*_DAY_KEY, "times", series.alias("series"), bands)


def get_slopes_in_view(requests: DataFrame, slopes: DataFrame) -> DataFrame:
    """For each request, return its well's slopes for the half-hour windows that start in the zoom range."""
    days = _join_requested_days(
        _with_zoom_range(requests), _collect_daily_points(slopes), col("zoom_start")
    )
    points = days.select(
        "request_id", "well", "zoom_start", "zoom_end", inline("points")
    )
    in_view = points.filter(
        _overlaps_zoom_range(col("window_start"), col("window_start"))
    )
    return in_view.select("request_id", "window_start", "well", *SLOPES)


def get_bands_in_view(
    requests: DataFrame, slopes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the events overlapping each request's zoom range, with the maximum slope in view as ``label_height``."""
    peaks = slopes.select("well", "window_start", greatest(*SLOPES).alias("peak"))
    charts = _collect_daily_points(peaks).join(
        _collect_daily_bands(blocks), _DAY_KEY, "full"
    )
    days = _join_requested_days(
        _with_zoom_range(requests), charts, col("zoom_start") - interval(BLOCK)
    )
    points = F.filter(
        "points",
        lambda point: _overlaps_zoom_range(point.window_start, point.window_start),
    )
    in_view = days.select(
        "request_id",
        "well",
        (size(points) > 0).alias("has_points"),
        array_max(points.peak).alias("peak"),
        F.filter(
            "bands", lambda band: _overlaps_zoom_range(band.group_start, band.group_end)
        ).alias("bands"),
    )
    request_window = Window.partitionBy("request_id")
    height = when(
        F.max("has_points").over(request_window), F.max("peak").over(request_window)
    ).otherwise(0.0)
    bands = in_view.withColumn("label_height", height).select(
        "request_id", "well", "label_height", inline("bands")
    )
    midpoint = (col("group_start") + interval(BLOCK / 2)).alias("label_time")
    return bands.select(
        "request_id",
        "group_start",
        "group_end",
        "well",
        "dominant_status",
        midpoint,
        "label_height",
    )


def build_view_payloads(
    requests: DataFrame, slopes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return each request with its data in view, in the format of `build_daily_payloads`, plus ``label_height``."""
    charts = _collect_daily_points(slopes).join(
        _collect_daily_bands(blocks), _DAY_KEY, "full"
    )
    days = _join_requested_days(
        _with_zoom_range(requests), charts, col("zoom_start") - interval(BLOCK)
    )
    in_view = {
        "points": F.filter(
            "points",
            lambda point: _overlaps_zoom_range(point.window_start, point.window_start),
        ),
        "bands": F.filter(
            "bands", lambda band: _overlaps_zoom_range(band.group_start, band.group_end)
        ),
    }
    agg_exprs = (
        sort_array(flatten(collect_list(items))).alias(name)
        for name, items in in_view.items()
    )
    views = requests.join(
        days.groupBy("request_id").agg(*agg_exprs), "request_id", "left"
    )
    points = coalesce("points", array())
    height = when(
        size(points) > 0, greatest(*(array_max(points[slope]) for slope in SLOPES))
    ).otherwise(0.0)
    return views.select(
        *requests.columns,
        *_build_series_columns(points, col("bands")),
        height.alias("label_height"),
    )


def _build_series_columns(points: Column, bands: Column) -> list[Column]:
    def format_band(band: Column) -> Column:
        return struct(
            time_text(band.group_start).alias("band_start"),
            time_text(band.group_end).alias("band_end"),
            band.dominant_status.alias("label"),
        )

    return [
        transform(points.window_start, lambda start: time_text(start)).alias("times"),
        *(points[slope].alias(slope) for slope in SLOPES),
        coalesce(transform(bands, format_band), array()).alias("bands"),
    ]


def _collect_daily_points(half_hours: DataFrame) -> DataFrame:
    return _collect_by_day(half_hours, "window_start", "points")


def _collect_daily_bands(blocks: DataFrame) -> DataFrame:
    return _collect_by_day(
        events(blocks).select("well", "group_start", "group_end", "dominant_status"),
        "group_start",
        "bands",
    )


def _collect_by_day(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    item = struct(
        time_col, *(column for column in df.columns if column not in ("well", time_col))
    )
    by_day = df.groupBy("well", to_date(time_col).alias("chart_date"))
    return by_day.agg(sort_array(collect_list(item)).alias(output_col))


def _with_zoom_range(requests: DataFrame) -> DataFrame:
    """Set both zoom bounds to null if either is missing, so that the request is treated as unbounded."""
    is_bounded = col("zoom_start").isNotNull() & col("zoom_end").isNotNull()
    return requests.withColumns(
        {name: when(is_bounded, col(name)) for name in ("zoom_start", "zoom_end")}
    )


def _overlaps_zoom_range(start: Column, end: Column) -> Column:
    return col("zoom_start").isNull() | (
        (end >= col("zoom_start")) & (start <= col("zoom_end"))
    )


def _join_requested_days(
    requests: DataFrame, days: DataFrame, range_start: Column
) -> DataFrame:
    """Join each request to its well's daily rows from ``range_start`` to the end of the zoom range."""
    days = materialise(days)
    spans = days.groupBy("well").agg(
        F.min("chart_date").alias("first_day"), F.max("chart_date").alias("last_day")
    )
    start_date = greatest("first_day", to_date(range_start))
    end_date = least("last_day", to_date("zoom_end"))
    exploded_day = explode(
        when(
            start_date <= end_date, sequence(unix_date(start_date), unix_date(end_date))
        )
    )
    request_days = salted_join(requests, spans, ["well"]).select(
        *requests.columns, exploded_day.alias("chart_date")
    )
    return salted_join(
        request_days.withColumn("chart_date", date_from_unix_date("chart_date")),
        days,
        _DAY_KEY,
    )
