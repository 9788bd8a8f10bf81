"""Arithmetic on timezone-naive timestamps.

Readings use their well's local time, without a time zone. Functions such as ``date_trunc`` and
``date_format`` convert through the session time zone and shift timestamps in a daylight-saving gap,
so they are avoided here: these expressions give the same result in every session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    month,
    substring,
    weekday,
    when,
    window,
)

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
BLOCK = timedelta(hours=3)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def whole_seconds(duration: timedelta) -> int:
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(
            f"A width must be a positive number of whole seconds, not {duration}"
        )
    return int(duration.total_seconds())


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {whole_seconds(duration)} SECONDS")


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    return lit(str(value)).cast("timestamp_ntz")


def start_of_day(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")


def floor_time(time: Column | str, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket. ``duration`` must divide a day evenly.

    Selecting this column drops rows with a null timestamp.
    """
    return window(time, f"{whole_seconds(duration)} seconds").start


def intervals_between(start: Column, end: Column, duration: timedelta) -> Column:
    """Count the whole intervals of length ``duration`` between ``start`` and a later ``end``."""
    return floor((end - start).cast("bigint") / whole_seconds(duration))


def floor_from_origin(origin: Column, time: Column, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket, with buckets aligned to an earlier ``origin``."""
    return origin + interval(duration) * intervals_between(origin, time, duration)


def ceil_from_origin(origin: Column, time: Column, duration: timedelta) -> Column:
    """Return the first bucket start at or after the timestamp."""
    bucket_start = floor_from_origin(origin, time, duration)
    return when(bucket_start == time, time).otherwise(bucket_start + interval(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``, however far apart they are."""
    elapsed = end - start
    seconds = elapsed.cast("bigint")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_ntz_lit("1970-01-01"), time)


def is_on_day(time: Column, day: date) -> Column:
    """Check whether the timestamp falls on ``day``, using a range filter to allow predicate pushdown."""
    return (time >= timestamp_ntz_lit(day)) & (time < timestamp_ntz_lit(day + DAY))


def time_text(time: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(time.cast("string"), 1, 19)


def calendar_fields(time: Column) -> dict[str, Column]:
    """Extract the hour, day of week (Monday is 0) and month."""
    return {"hour": hour(time), "day_of_week": weekday(time), "month": month(time)}
