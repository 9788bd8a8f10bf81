"""Split CSV lines into cells and parse the cells into typed values.

Every parser validates the cell's format first, because Spark's casts accept values that are invalid
in these files, such as a date without a time, or ``1d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    split_part,
    transform,
    when,
)

from liftwatch.functions.numbers import finite

BYTE_ORDER_MARK = "\ufeff"
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_CELL_AND_COMMA = r'((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_US_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
_SHEET_DATE = r"\A\d\d?-[A-Za-z]{3}-\d\d\z"


def first_line(text: Column) -> Column:
    """Extract the first line of a file, without the byte order mark or line ending."""
    return regexp_extract(text, rf"\A{BYTE_ORDER_MARK}?([^\n]*?)(\r?\n|\z)", 1)


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Return null if it has an odd number of quotes."""
    n_quotes = length(line) - length(replace(line, lit('"')))
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        n_quotes % 2 == 0, transform(quoted_cells, _unquote)
    )


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces. Return null if invalid."""
    return when(cell.rlike(_DECIMAL), finite(cell.try_cast("double")))


def strip_formatting(cell: Column) -> Column:
    return regexp_replace(cell, r"[^0-9.\-]", "")


def clean_number(cell: Column) -> Column:
    """Parse a number from a formatted spreadsheet cell, such as ``12,340`` or ``100 %``."""
    return parse_number(strip_formatting(cell))


def parse_time(cell: Column) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` format. Return null if invalid."""
    reordered = regexp_replace(cell, _US_TIME, "$3-$1-$2 $4:00")
    return (
        when(cell.rlike(_ISO_TIME), cell)
        .when(cell.rlike(_US_TIME), reordered)
        .try_cast("timestamp_ntz")
    )


def parse_time_strictly(cell: Column) -> Column:
    """Like `parse_time`, but fail the job if a non-null cell is not a valid timestamp."""
    parse_error = raise_error(concat(lit("Unreadable time: "), cell))
    return coalesce(parse_time(cell), when(cell.isNotNull(), parse_error))


def parse_sheet_date(cell: Column) -> Column:
    """Parse a date such as ``7-Mar-25``, interpreting the year as 20xx. Return null if invalid."""
    day, month, year = (split_part(cell, lit("-"), lit(index)) for index in (1, 2, 3))
    month_number = array_position(lit(list(MONTHS)), lower(month))
    reordered = concat_ws(
        "-", concat(lit("20"), year), month_number.cast("string"), day
    )
    return when(cell.rlike(_SHEET_DATE), reordered).try_cast("date")


def clean_name(name: Column) -> Column:
    """Lowercase a column name and replace spaces with underscores."""
    return replace(lower(name), lit(" "), lit("_"))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
