"""Parse and archive flow test files, one per well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, size, struct

from liftwatch.functions.cells import parse_number, parse_time
from liftwatch.operators.columns import evaluate_once
from liftwatch.schema import get_table_ddl
from liftwatch.sources import delimited
from liftwatch.sources.disk_files import SUFFIX, DiskFiles
from liftwatch.sources.well_tables import read_per_well, write_per_well

_COLUMN_POSITIONS = {"reading_time": 1, "observed_rate": 9}


def parse_flow_tests(files: DataFrame) -> DataFrame:
    """Parse rows with a timestamp and an observed rate. Headers are often blank, so columns are matched by position."""
    tests = _parse_flow_test_lines(
        delimited.with_header(files, "csv_text"),
        delimited.make_column_line_reader("csv_text", "file_name"),
    )
    return tests.select(
        "file_name", "line_no", _well_from_file_name(), "test.*"
    ).dropna()


def parse_flow_tests_on_disk(files: DiskFiles) -> DataFrame:
    """Like `parse_flow_tests`, but for files on disk. ``well`` is derived from the file name."""
    return (
        _parse_flow_test_lines(files.files, files.lines_of)
        .select("well", "line_no", "test.*")
        .dropna()
    )


def write_archive(files: DataFrame, path: str) -> None:
    """Archive each ``<site>.csv`` unchanged in its own partition, preserving the partitions of other sites."""
    site_files = files.filter(col("file_name").endswith(SUFFIX)).select(
        "*", _well_from_file_name()
    )
    write_per_well(site_files, path, [], columns=files.columns)


def read_from_archive(path: str, file_names: DataFrame) -> DataFrame:
    """Read the archived files matching the given ``file_name`` values, using dynamic partition pruning."""
    sites = file_names.filter(col("file_name").endswith(SUFFIX)).select(
        _well_from_file_name()
    )
    return read_per_well(
        file_names.sparkSession, path, get_table_ddl("rate_files"), sites
    )


def _well_from_file_name() -> Column:
    return regexp_replace("file_name", rf"\{SUFFIX}\z", "").alias("well")


def _parse_flow_test_lines(
    files: DataFrame, line_reader: delimited.LineReader
) -> DataFrame:
    valid_files = files.filter(size("header") >= max(_COLUMN_POSITIONS.values()))
    cells = delimited.filter_valid_rows(
        delimited.read_cells(valid_files, line_reader, _COLUMN_POSITIONS)
    )
    flow_test = struct(
        parse_time(col("reading_time")).alias("reading_time"),
        parse_number(col("observed_rate")).alias("observed_rate"),
    )
    return cells.withColumn("test", evaluate_once(flow_test))
