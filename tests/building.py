"""Helpers for building small test tables. Timestamps may be given as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from liftwatch.schema import TABLE_SCHEMAS, get_table_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp. A time without a date defaults to 30 March 2025."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-30 {text}")


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Unless a row overrides them, ids are sequential, the well is W-1 and the rest is null."""
    columns = TABLE_SCHEMAS[name]
    id_column = next(iter(columns))

    def fill_defaults(row_id: int, row: Mapping) -> dict:
        times = {
            key: at(value)
            for key, value in row.items()
            if columns[key] == "timestamp_ntz" and type(value) is str
        }
        return {id_column: row_id, "well": "W-1", **row, **times}

    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [fill_defaults(*indexed_row) for indexed_row in enumerate(rows, start=1)],
        schema,
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), get_table_ddl(name))


def series(
    spark: SparkSession, channel: str, *points: tuple[str | None, float | None]
) -> DataFrame:
    """Build pump readings for a single well and channel from (time, value) pairs."""
    return table(
        spark,
        "pump_readings",
        ({"reading_time": time, channel: value} for time, value in points),
    )


def write_tables(
    folder: Path, like: str | None = None, **tables: Iterable[Mapping]
) -> str:
    """Write the given tables to ``folder`` as Parquet, copying the others from the folder ``like`` if it is set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        if name in tables:
            pq.write_table(
                build_arrow_table(name, tables[name]), folder / f"{name}.parquet"
            )
        elif like:
            pq.write_table(
                pq.read_table(f"{like}/{name}.parquet"), folder / f"{name}.parquet"
            )
    return str(folder)


def write_text_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files to ``folder`` from a mapping of file name to content."""
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def get_file_mtimes(folder: Path, pattern: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file matching the glob pattern."""
    return {file: file.stat().st_mtime_ns for file in folder.glob(pattern)}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_column(df: DataFrame, name: str, order: str = "reading_id") -> list:
    return [value for _, value in collect_rows(df, order, name)]
