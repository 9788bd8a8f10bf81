"""Parse CSV files into lines and cells, using each file's own header."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    endswith,
    explode,
    get,
    least,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    when,
)

from liftwatch.functions.cells import empty_as_null, first_line, split_cells
from liftwatch.operators.columns import evaluate_once
from liftwatch.settings import get_shuffle_partitions

LINES_PER_CHUNK = 500

# Explodes each file row into one row per data line, with ``line_no``, ``line`` and the file's other columns.
LineReader = Callable[[DataFrame], DataFrame]


def with_header(files: DataFrame, text: str) -> DataFrame:
    """Add ``header``, the column names on line 1. The array is empty if that line is missing, empty or badly quoted."""
    header_names = coalesce(split_cells(empty_as_null(col("header"))), array())
    return files.withColumn("header", first_line(col(text))).withColumn(
        "header", evaluate_once(header_names)
    )


def has_column(header_name: str) -> Column:
    """Check whether the file's header contains this exact name."""
    return array_contains("header", header_name)


def missing_columns(headers: Mapping[str, str]) -> Column:
    """Return an array of the column names whose headers are missing from the file, in mapping order."""
    return array_compact(
        array(*(when(~has_column(header), name) for name, header in headers.items()))
    )


def read_cells(
    files: DataFrame, line_reader: LineReader, columns: Mapping[str, str | int]
) -> DataFrame:
    """Parse each data line into a row with the requested columns, ``line_no`` and the file's other columns.

    ``files`` comes from `with_header`. ``columns`` maps each output column to its header name (the first
    match, if duplicated) or 1-based position. Empty cells, missing cells and absent columns are null.
    A malformed line has null cells, the reason in ``fault`` and its raw text in ``line``.
    """
    positions = [
        lit(source) if isinstance(source, int) else array_position("header", source)
        for source in columns.values()
    ]
    lines_df = split_lines(
        files.withColumn("places", array(*positions).cast("array<int>")), line_reader
    )
    is_valid = col("fault").isNull()
    cells = (
        empty_as_null(get("cells", col("places")[i] - 1)) for i in range(len(columns))
    )
    parsed_cols = {name: when(is_valid, cell) for name, cell in zip(columns, cells)}
    return lines_df.withColumns(
        {**parsed_cols, "line": when(~is_valid, col("line"))}
    ).drop("places", "width", "cells")


def split_lines(files: DataFrame, line_reader: LineReader) -> DataFrame:
    """Split each data ``line`` into ``cells``, adding the header's ``width`` and a ``fault`` for malformed lines."""
    with_width_df = files.withColumn("width", size("header")).drop("header")
    parse_error = (
        when(col("line") == "", "empty")
        .when(col("cells").isNull(), "odd_quotes")
        .when(size("cells") > col("width"), "too_many_cells")
    )
    return (
        line_reader(with_width_df)
        .withColumn("cells", evaluate_once(split_cells(col("line"))))
        .withColumn("fault", parse_error)
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Drop malformed rows from the output of `read_cells`."""
    return parsed_df.filter(col("fault").isNull()).drop("line", "fault")


def read_valid_rows(
    files: DataFrame, text: str, key: str, columns: Mapping[str, str | int]
) -> DataFrame:
    """Parse the file contents in the column named by ``text`` and return the valid rows."""
    return filter_valid_rows(
        read_cells(files, make_column_line_reader(text, key), columns)
    )


def make_column_line_reader(text: str, key: str) -> LineReader:
    return partial(_explode_numbered_lines, text=text, key=key)


def _explode_numbered_lines(files: DataFrame, text: str, key: str) -> DataFrame:
    """Explode files into numbered lines, repartitioning by chunk so that large files are parsed in parallel."""
    other_cols = [name for name in files.columns if name != text]
    all_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    first_no = col("first_no")
    last_no = col("last_no")
    chunks_df = (
        files.withColumn("lines", evaluate_once(all_lines))
        .withColumn("last_no", size("lines") - endswith(text, lit("\n")).cast("int"))
        .withColumn(
            "first_no",
            explode(when(last_no > 1, sequence(lit(2), last_no, lit(LINES_PER_CHUNK)))),
        )
        .withColumn(
            "lines",
            F.slice(
                "lines", first_no, least(last_no - first_no + 1, lit(LINES_PER_CHUNK))
            ),
        )
        .select(*other_cols, "first_no", "lines")
        .repartition(get_shuffle_partitions(files.sparkSession), key, "first_no")
    )
    lines_df = chunks_df.select(
        *other_cols, "first_no", posexplode("lines").alias("offset", "line")
    )
    return lines_df.select(
        *other_cols, (first_no + col("offset")).alias("line_no"), "line"
    )
