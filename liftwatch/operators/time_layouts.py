"""Infer each file's timestamp layout by a plurality vote over its timestamp strings.

A single value such as ``3/4/2025 14:05`` is ambiguous, and the first line of a file may be an outlier.
All lines are therefore considered, and the whole file is parsed with a single layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    regexp_replace,
    when,
)

from liftwatch.functions.numbers import map_values
from liftwatch.functions.times import HOUR, interval
from liftwatch.operators.joins import join_lookup_table

_YEAR = r"(?!0000)(\d{4})"
_DAY = r"(\d\d?)"
_ONE_TO_TWELVE = "(0?[1-9]|1[0-2])"


def _make_layout_parser(regex: str, replacement: str) -> Callable[[Column], Column]:
    """Build a parser for strings that fully match ``regex``. The cast returns null for invalid timestamps."""
    anchored = rf"\A{regex}\z"
    return lambda text: when(
        text.rlike(anchored), regexp_replace(text, anchored, replacement)
    ).try_cast("timestamp_ntz")


def _make_year_first_parser(separator: str) -> Callable[[Column], Column]:
    """Build a year-first parser for up to six fractional digits. A zero is appended so the fraction is never empty."""
    return _make_layout_parser(
        rf"{_YEAR}(-\d\d-\d\d){separator}(\d\d:\d\d:\d\d)(?:\.(\d{{0,6}}))?",
        "$1$2 $3.$4\\0",
    )


def _parse_twelve_hour(text: Column) -> Column:
    parse_clock_time = _make_layout_parser(
        rf"{_ONE_TO_TWELVE}/{_DAY}/{_YEAR} {_ONE_TO_TWELVE}(:\d\d:\d\d) [AP]M",
        "$3-$1-$2 $4$5",
    )
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return parse_clock_time(text) + interval(12 * HOUR) * half_day_offset


# Maps each layout's pattern to its parser. A layout's ID is its index in this dict.
LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss.SSSSSS": _make_year_first_parser(" "),
    "yyyy-MM-ddTHH:mm:ss": _make_year_first_parser("T"),
    "M/d/yyyy h:mm:ss a": _parse_twelve_hour,
    "M/d/yyyy H:mm": _make_layout_parser(
        rf"{_ONE_TO_TWELVE}/{_DAY}/{_YEAR} (\d\d?:\d\d)", "$3-$1-$2 $4:00"
    ),
    "d/M/yyyy H:mm": _make_layout_parser(
        rf"{_DAY}/{_ONE_TO_TWELVE}/{_YEAR} (\d\d?:\d\d)", "$3-$2-$1 $4:00"
    ),
}
MONTH_FIRST, DAY_FIRST = 3, 4


def vote(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the ``layout`` that parses the most ``time_text`` values in each file.

    Ties go to the first layout, and files without timestamp strings get null. Also returns the layout's
    ``pattern``, the value count ``n_times``, the parse failure count ``n_unreadable``, and ``day_first_doubt``,
    which is true when month-first wins but day-first parses as many values and yields a different timestamp.
    Votes are plain counts, so each task shuffles one row per file regardless of file size.
    """
    timestamps = [col(f"moment_{i}") for i in range(len(LAYOUTS))]
    parsed_cols = {
        f"moment_{i}": parser(col("time_text"))
        for i, parser in enumerate(LAYOUTS.values())
    }
    differs = timestamps[DAY_FIRST].isNotNull() & ~timestamps[DAY_FIRST].eqNullSafe(
        timestamps[MONTH_FIRST]
    )
    agg_exprs = array(*map(count, timestamps)).alias("votes"), bool_or(differs).alias(
        "differs"
    )
    vote_counts = (
        lines.withColumns(parsed_cols)
        .groupBy(*file_key)
        .agg(count("time_text").alias("n_times"), *agg_exprs)
    )

    votes = col("votes")
    layout = when(col("n_times") > 0, array_position(votes, array_max(votes)) - 1).cast(
        "int"
    )
    is_ambiguous = (
        layout.eqNullSafe(MONTH_FIRST)
        & (votes[MONTH_FIRST] == votes[DAY_FIRST])
        & col("differs")
    )
    return vote_counts.select(
        *file_key,
        layout.alias("layout"),
        map_values(layout, dict(enumerate(LAYOUTS))).alias("pattern"),
        "n_times",
        (col("n_times") - array_max(votes)).alias("n_unreadable"),
        is_ambiguous.alias("day_first_doubt"),
    )


def read_times(
    lines: DataFrame, layouts: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Add the file's ``layout`` and ``day_first_doubt``, and parse ``reading_time`` (null if parsing fails)."""
    joined = join_lookup_table(
        lines, layouts.select(*file_key, "layout", "day_first_doubt"), file_key, "inner"
    )
    candidates = (
        when(col("layout") == i, parser(col("time_text")))
        for i, parser in enumerate(LAYOUTS.values())
    )
    return joined.select(
        *lines.columns,
        "layout",
        coalesce(*candidates).alias("reading_time"),
        "day_first_doubt",
    )
