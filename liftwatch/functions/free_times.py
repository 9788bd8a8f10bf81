"""Parse timestamps in any common format. Everything except the day/month order is inferred from each value.

Supported dates include ``2025-03-30``, ``20250330``, ``3/30/25``, ``30.03.2025``, ``30-Mar-25`` and ``March 30, 2025``.
A time of day may follow, with optional seconds, fractional seconds, AM/PM and time zone. The time defaults
to midnight, and the time zone is ignored because readings use their well's local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    position,
    regexp_replace,
    rpad,
    split,
    trim,
    upper,
    when,
)

MONTH_NAMES = "January February March April May June July August September October November December".split()
# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
TWO_DIGIT_YEAR_PIVOT = "69"

_MONTH_NAME = "[A-Z]{3,9}"
_DATE = rf"(\d{{4}}|\d\d?|{_MONTH_NAME})[-/. ]++(\d\d?|{_MONTH_NAME})[-/., ]++(\d{{4}}|\d\d?)"
_TIME_OF_DAY = r"(\d\d?):(\d\d)(?::(\d\d)(?:[.,](\d{1,9}))?)? ?([AP]M)? ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)?"
_TIMESTAMP = rf"\A{_DATE}(?:[T, ]++{_TIME_OF_DAY})?\z"
_MONTH_NAME_WIDTH = 10


def extract_timestamp_fields(text: Column) -> Column:
    """Extract the three date fields in input order, then hour, minute, second, fraction and AM/PM (empty if absent).

    Returns null if the text doesn't match the timestamp pattern. `timestamp_from_fields` references the
    fields many times, so compute them once.
    """
    normalized = upper(trim(text))
    with_colons = regexp_replace(
        normalized, r"\A(\d{8})[T ]?(\d\d)(\d\d)(\d\d)", "$1 $2:$3:$4"
    )
    delimited = regexp_replace(with_colons, r"\A(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3")
    return when(
        delimited.rlike(_TIMESTAMP),
        split(regexp_replace(delimited, _TIMESTAMP, "$1;$2;$3;$4;$5;$6;$7;$8"), ";"),
    )


def timestamp_from_fields(fields: Column, day_first: Column) -> Column:
    """Build a timestamp from the output of `extract_timestamp_fields`. Return null if invalid.

    ``day_first`` applies only when the date format leaves the day/month order ambiguous.
    """
    first, second, third, *time_parts = (fields[index] for index in range(8))
    year_first = first.rlike(r"\d{4}")
    month_first = ~year_first & (
        _is_month_name(first) | ~(_is_month_name(second) | day_first)
    )
    year = _expand_year(when(year_first, first).otherwise(third))
    month = _month_number(when(month_first, first).otherwise(second))
    day = when(year_first, third).when(month_first, second).otherwise(first)
    return concat(
        year, lit("-"), month, lit("-"), day, lit(" "), _format_time_of_day(*time_parts)
    ).try_cast("timestamp_ntz")


def _is_month_name(field: Column) -> Column:
    return field >= "A"


def _expand_year(year: Column) -> Column:
    century = when(year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    return when(length(year) == 2, concat(century, year)).when(
        (length(year) == 4) & (year != "0000"), year
    )


def _month_number(month: Column) -> Column:
    """Convert a full or abbreviated month name to its number. Unknown names map to 0, making the date invalid."""
    padded_names = "".join(
        f" {name.upper()}".ljust(_MONTH_NAME_WIDTH) for name in MONTH_NAMES
    )
    number = ceil(
        position(concat(lit(" "), month), lit(padded_names)) / _MONTH_NAME_WIDTH
    )
    return when(_is_month_name(month), number.cast("string")).otherwise(month)


def _format_time_of_day(
    hour: Column, minute: Column, second: Column, fraction: Column, am_pm: Column
) -> Column:
    raw_hour = lpad(hour, 2, "0").cast("int")
    hour_24 = when(am_pm == "", raw_hour).when(
        raw_hour.between(1, 12), raw_hour % 12 + 12 * (am_pm == "PM").cast("int")
    )
    minute_second = concat_ws(":", lpad(minute, 2, "0"), lpad(second, 2, "0"))
    return concat(
        hour_24.cast("string"),
        lit(":"),
        minute_second,
        lit("."),
        rpad(fraction, 6, "0"),
    )
