"""Save and load tables, inferring the format from the path's extension."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_csv
from pyspark.sql.types import StructType

FORMATS = {".csv": "csv", ".parquet": "parquet"}

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
_CSV_ROWS_PER_FILE = 2_000_000
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": _CSV_ROWS_PER_FILE},
    "parquet": {},
}
# An empty cell is null regardless of nullValue; with Spark's default, a quoted "" would be null too.
READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\uffff"},
    "parquet": {},
}


def file_format(path: str) -> str:
    suffix = PurePosixPath(path).suffix.lower()
    if suffix not in FORMATS:
        raise ValueError(
            f"Can't tell the format of {path!r}: use one of the suffixes {', '.join(FORMATS)}"
        )
    return FORMATS[suffix]


def prepare_for_format(df: DataFrame, format_name: str) -> DataFrame:
    """For CSV, cast ``timestamp_ntz`` columns to strings, with fractional seconds only where nonzero."""
    if format_name != "csv":
        return df
    return df.withColumns(
        {
            name: col(f"`{name}`").cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialise the columns to the CSV line that `save_table` would write."""
    return to_csv(
        struct(*columns),
        {option: str(value).lower() for option, value in _CSV_DIALECT.items()},
    )


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame, creating missing folders and overwriting existing output, and return the saved table."""
    fmt = file_format(path)
    prepare_for_format(df, fmt).write.format(fmt).options(**WRITE_OPTIONS[fmt]).mode(
        "overwrite"
    ).save(path)
    return load_table(df.sparkSession, path, df.schema)


def load_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a table, passing ``options`` to Spark's reader. Without a schema, CSV columns are read as strings."""
    fmt = file_format(path)
    return spark.read.load(
        path, format=fmt, schema=schema, **{**READ_OPTIONS[fmt], **options}
    )
