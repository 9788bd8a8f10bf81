"""Helpers for comparing a job's output with the result of a reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from liftwatch.schema import TABLE_SCHEMAS

RELATIVE, ABSOLUTE = 1e-9, 1e-10


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, non-nested types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    scalar_cols = [
        field.name for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    assert {name: actual[name].type for name in scalar_cols} == {
        name: expected[name].type for name in scalar_cols
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    sort_cols = [
        name for name in scalar_cols if not pa.types.is_floating(expected[name].type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = np.flatnonzero([not _is_close(*pair) for pair in pairs])
            assert not len(mismatches), (
                f"{len(mismatches)} rows differ in {name}: "
                f"{actual.take(mismatches[:2]).to_pylist()}, expected {expected.take(mismatches[:2]).to_pylist()}"
            )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=RELATIVE, abs_tol=ABSOLUTE)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected
