"""Helpers for validating, cleaning and reshaping DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import NumericType

from liftwatch.functions.cells import empty_as_null
from liftwatch.functions.numbers import finite


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The table has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ID columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and not field.name.endswith("_id")
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null, so that aggregates skip them."""
    return df.withColumns(
        {
            name: finite(col(f"`{name}`"))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def nullify_empty_text(df: DataFrame) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: empty_as_null(col(f"`{name}`")) for name in string_cols}
    )


def convert_columns(
    df: DataFrame, names: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transforms`` in order to several columns of the same type by mapping over an array of them.

    Repeating a long expression for each column makes codegen emit a method too large for the JVM to compile.
    """
    array_df = df.withColumn("_converted", reduce(transform, transforms, array(*names)))
    return array_df.withColumns(
        {name: get("_converted", i) for i, name in enumerate(names)}
    ).drop("_converted")


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, float] | None = None,
) -> DataFrame:
    """Select and cast exactly the columns in ``schema``.

    Missing columns are filled with their default, or null. Nulls in existing columns are preserved.
    """
    existing_cols, defaults = set(df.columns), defaults or {}
    values = {
        name: col(name) if name in existing_cols else lit(defaults.get(name))
        for name in schema
    }
    return df.select(
        *(values[name].cast(dtype).alias(name) for name, dtype in schema.items())
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per variant: its name in ``label_col``, then its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(variant).alias(label_col),
                    *(value.alias(name) for name, value in columns.items()),
                )
                for variant, columns in variants.items()
            )
        )
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so the optimiser can't inline it into every filter."""
    return explode(array(expr))
