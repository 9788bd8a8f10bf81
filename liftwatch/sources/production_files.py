"""Parse daily production sheets from uploads or from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from liftwatch.functions.cells import clean_number, parse_number, parse_sheet_date
from liftwatch.operators.columns import evaluate_once
from liftwatch.operators.production import clean_production
from liftwatch.schema import PRODUCTION_NUMERIC_COLUMNS
from liftwatch.sources import delimited
from liftwatch.sources.disk_files import DiskFiles

_SHEET_COLUMN_POSITIONS = {
    name: pos
    for pos, name in enumerate(("prod_date", *PRODUCTION_NUMERIC_COLUMNS), start=1)
}
_WATERCUT_HEADERS = {"prod_date": "Date", "wc": "WC"}


def parse_sheets(uploads: DataFrame) -> DataFrame:
    """Parse the dated rows of each twelve-column ``prod_csv``. Headers repeat, so columns are matched by position."""
    files = _files(uploads).filter(size("header") == len(_SHEET_COLUMN_POSITIONS))
    cells = delimited.read_valid_rows(
        files, "prod_csv", "upload_id", _SHEET_COLUMN_POSITIONS
    )
    return clean_production(
        cells.select("upload_id", "line_no", "well", *_SHEET_COLUMN_POSITIONS)
    )


def find_malformed_sheets(uploads: DataFrame) -> DataFrame:
    """Return the files that `parse_sheets` skips, with their column counts."""
    column_counts = _files(uploads).select(
        "upload_id", "well", size("header").alias("n_columns")
    )
    return column_counts.filter(col("n_columns") != len(_SHEET_COLUMN_POSITIONS))


def parse_watercut(uploads: DataFrame) -> DataFrame:
    """Return the date and the raw, parsed and cleaned water cut, matching columns by header name."""
    lines = _parse_watercut_lines(
        _files(uploads), delimited.make_column_line_reader("prod_csv", "upload_id")
    )
    return lines.select(
        "upload_id", "line_no", "well", "prod_date", "wc_raw", "wc_plain", "wc"
    )


def parse_watercut_on_disk(sheets: DiskFiles) -> DataFrame:
    """Like `parse_watercut`, but for files on disk, one per well."""
    return _parse_watercut_lines(sheets.files, sheets.lines_of)


def find_sheets_without_watercut(uploads: DataFrame) -> DataFrame:
    """Return the files that `parse_watercut` skips, with their missing columns."""
    missing = delimited.missing_columns(_WATERCUT_HEADERS).alias("missing_columns")
    return (
        _files(uploads)
        .select("upload_id", "well", missing)
        .filter(size("missing_columns") > 0)
    )


def _parse_watercut_lines(
    files: DataFrame, line_reader: delimited.LineReader
) -> DataFrame:
    valid_files = files.filter(size(delimited.missing_columns(_WATERCUT_HEADERS)) == 0)
    cells = delimited.filter_valid_rows(
        delimited.read_cells(valid_files, line_reader, _WATERCUT_HEADERS)
    )
    with_dates = cells.withColumn(
        "prod_date", evaluate_once(parse_sheet_date(col("prod_date")))
    )
    raw_wc = col("wc")
    wc_columns = {
        "wc_raw": raw_wc,
        "wc_plain": parse_number(raw_wc),
        "wc": clean_number(raw_wc),
    }
    return with_dates.dropna(subset="prod_date").withColumns(wc_columns)


def _files(uploads: DataFrame) -> DataFrame:
    sheets = uploads.filter(col("prod_csv").isNotNull()).select(
        "upload_id", "well", "prod_csv"
    )
    return delimited.with_header(sheets, "prod_csv")
