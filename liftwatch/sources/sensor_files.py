"""Parse and validate sensor exports from the uploads table or from disk."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from liftwatch.functions.cells import (
    empty_as_null,
    first_line,
    parse_number,
    parse_time,
    parse_time_strictly,
)
from liftwatch.operators import date_orders, time_layouts
from liftwatch.operators.columns import evaluate_once, convert_columns
from liftwatch.schema import CHANNELS, DEFAULT_VALUES, SENSOR_HEADERS
from liftwatch.sources import delimited
from liftwatch.sources.disk_files import DiskFiles
from liftwatch.sources.storage import materialise

_EXPECTED_HEADERS = {
    name: header for name, header in SENSOR_HEADERS.items() if name != "virtual_rate"
}
_DEFAULTED_HEADERS = {
    **{name: SENSOR_HEADERS[name] for name in CHANNELS},
    "slope": "Slope",
}
_UPLOAD_LINE_READER = delimited.make_column_line_reader("sensor_csv", "upload_id")


@dataclass(frozen=True)
class TimestampParser:
    """Parser for export timestamps. Accepts the two standard formats by default.

    With ``infer_times``, one format is inferred per file by a vote over its rows: see `time_layouts`.
    With a ``date_order`` of vote, month_first or day_first, any common format is accepted: see `date_orders`.
    """

    infer_times: bool = False
    date_order: str | None = None

    def __post_init__(self) -> None:
        if self.infer_times and self.date_order:
            raise ValueError("Choose either infer_times or a date_order")

    def add_times(self, lines: DataFrame) -> DataFrame:
        if self.date_order:
            return date_orders.parse_times(lines, ["well"], self.date_order)
        if self.infer_times:
            return time_layouts.read_times(
                lines, materialise(time_layouts.vote(lines, ["well"])), ["well"]
            )
        return lines.withColumn("reading_time", parse_time(col("time_text")))


def parse_readings(uploads: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each ``sensor_csv`` that has a time column into typed rows with a fixed schema.

    With ``strict``, an unparseable timestamp fails the job; otherwise it becomes null.
    """
    return delimited.filter_valid_rows(parse_all_lines(uploads, strict=strict))


def parse_all_lines(uploads: DataFrame, *, strict: bool = False) -> DataFrame:
    """Like `parse_readings`, but keep malformed rows, with the error in ``fault`` and the raw text in ``line``."""
    cells = delimited.read_cells(
        _filter_files_with_time_column(uploads), _UPLOAD_LINE_READER, SENSOR_HEADERS
    )
    return _cast_columns(
        cells.select("upload_id", "line_no", "well", *SENSOR_HEADERS, "line", "fault"),
        strict,
    )


def parse_exports(
    exports: DiskFiles,
    defaults: Mapping[str, float] | None = None,
    *,
    times: TimestampParser = TimestampParser(),
) -> DataFrame:
    """Parse each file that has a time column into typed rows. Missing channels get their default value, or null."""
    return times.add_times(parse_untimed_exports(exports, defaults)).select(
        "well", "line_no", *SENSOR_HEADERS
    )


def parse_untimed_exports(
    exports: DiskFiles, defaults: Mapping[str, float] | None = None
) -> DataFrame:
    """Like `parse_exports`, but return the raw ``time_text`` instead of a parsed timestamp."""
    files = _with_missing_columns(exports.files.filter(_has_time_column()))
    cells = delimited.filter_valid_rows(
        delimited.read_cells(files, exports.lines_of, SENSOR_HEADERS)
    )
    readings = _fill_defaults(
        convert_columns(cells, CHANNELS, parse_number), defaults or {}
    )
    return readings.select("well", "line_no", *SENSOR_HEADERS).withColumnRenamed(
        "reading_time", "time_text"
    )


def parse_all_cells(
    exports: DiskFiles, *, times: TimestampParser = TimestampParser()
) -> DataFrame:
    """Unpivot rows with a valid timestamp into ``well``, ``reading_time``, ``column_no`` and a nullable ``cell``."""
    time_position = array_position("header", SENSOR_HEADERS["reading_time"]).cast("int")
    files = exports.files.filter(_has_time_column()).withColumn(
        "time_place", time_position
    )
    lines = delimited.filter_valid_rows(delimited.split_lines(files, exports.lines_of))
    time_text = empty_as_null(get("cells", col("time_place") - 1))
    parsed = times.add_times(lines.withColumn("time_text", time_text))
    padded = concat(
        "cells", array_repeat(lit(None).cast("string"), col("width") - size("cells"))
    )
    valid_rows = parsed.withColumn(
        "reading_time", evaluate_once(col("reading_time"))
    ).dropna(subset="reading_time")
    cells = valid_rows.select(
        "well", "reading_time", posexplode(padded).alias("place", "cell")
    )
    return cells.select(
        "well", "reading_time", (col("place") + 1).alias("column_no"), "cell"
    )


def extract_time_texts(uploads: DataFrame) -> DataFrame:
    """Extract the raw ``time_text`` from each row of every ``sensor_csv`` that has a time column."""
    columns = {"time_text": SENSOR_HEADERS["reading_time"]}
    return delimited.read_valid_rows(
        _filter_files_with_time_column(uploads), "sensor_csv", "upload_id", columns
    )


def parse_with_defaults(uploads: DataFrame) -> DataFrame:
    """Parse each row's numeric values, filling in defaults for columns missing from its file."""
    cells = delimited.read_valid_rows(
        _with_missing_columns(_filter_files_with_time_column(uploads)),
        "sensor_csv",
        "upload_id",
        _DEFAULTED_HEADERS,
    )
    readings = convert_columns(cells, list(DEFAULT_VALUES), parse_number)
    return _fill_defaults(readings, DEFAULT_VALUES).select(
        "upload_id", "line_no", *DEFAULT_VALUES
    )


def find_defaulted_columns(uploads: DataFrame) -> DataFrame:
    """Return the columns that `parse_with_defaults` adds to each file."""
    return _with_missing_columns(_filter_files_with_time_column(uploads)).select(
        "upload_id", "well", explode("absent").alias("added_column")
    )


def rejected_files(uploads: DataFrame) -> DataFrame:
    """Return the uploads that fail header validation, with the reason in ``verdict``."""
    return (
        _files(uploads)
        .select("upload_id", "well", _header_validation_result("sensor_csv"))
        .dropna(subset="verdict")
    )


def find_rejected_exports(exports: DiskFiles) -> DataFrame:
    """Return the wells whose file is corrupt or fails header validation, with the reason in ``verdict``."""
    return exports.files.select(
        "well", _header_validation_result("first_line", if_null="damaged")
    ).dropna(subset="verdict")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return the validation result, missing columns and row counts for each upload."""
    files = _files(uploads)
    raw_times = delimited.read_valid_rows(
        files, "sensor_csv", "upload_id", {"time": SENSOR_HEADERS["reading_time"]}
    )
    counts = raw_times.groupBy("upload_id").agg(
        count("*").alias("n_lines"), count(parse_time(col("time"))).alias("n_timed")
    )
    missing = delimited.missing_columns(_EXPECTED_HEADERS).alias("missing_columns")
    header_results = files.select(
        "upload_id", "well", _header_validation_result("sensor_csv"), missing
    )
    content_result = when(col("n_timed") == 0, "no_readings").otherwise("ok")
    with_counts = header_results.join(counts, "upload_id", "left").fillna(
        0, ["n_lines", "n_timed"]
    )
    return with_counts.withColumn("verdict", coalesce("verdict", content_result))


def _files(uploads: DataFrame) -> DataFrame:
    return delimited.with_header(
        uploads.select("upload_id", "well", "sensor_csv"), "sensor_csv"
    )


def _filter_files_with_time_column(uploads: DataFrame) -> DataFrame:
    return _files(uploads).filter(_has_time_column())


def _has_time_column() -> Column:
    return delimited.has_column(SENSOR_HEADERS["reading_time"])


def _header_validation_result(text: str, if_null: str = "no_file") -> Column:
    return (
        when(col(text).isNull(), if_null)
        .when(first_line(col(text)) == "", "no_header")
        .when(~_has_time_column(), "no_time_column")
        .alias("verdict")
    )


def _with_missing_columns(files: DataFrame) -> DataFrame:
    return files.withColumn("absent", delimited.missing_columns(_DEFAULTED_HEADERS))


def _fill_defaults(readings: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    values = {
        name: when(array_contains("absent", name), value)
        for name, value in defaults.items()
    }
    return readings.withColumns(
        {
            name: coalesce(name, values[name])
            for name in readings.columns
            if name in values
        }
    )


def _cast_columns(cells: DataFrame, strict: bool) -> DataFrame:
    with_timestamps = convert_columns(
        cells, ["reading_time"], parse_time_strictly if strict else parse_time
    )
    return convert_columns(with_timestamps, CHANNELS, parse_number)
