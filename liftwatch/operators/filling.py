"""Impute missing values in a well's channels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from liftwatch.operators.joins import with_well_aggregates
from liftwatch.operators.timeline import Timeline


def with_well_means(
    df: DataFrame,
    columns: Sequence[str],
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add per-well column means for `impute_with_well_mean` and `is_all_null_for_well`. ``arrange`` may shuffle."""
    means = (avg(name).alias(f"well_mean_{name}") for name in dict.fromkeys(columns))
    return with_well_aggregates(df, *means, arrange=arrange)


def drop_well_means(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("well_mean_")))


def impute_with_well_mean(name: str) -> Column:
    """Replace nulls with the well's mean, or with 0 if the column is entirely null for the well."""
    return coalesce(name, f"well_mean_{name}", lit(0.0))


def is_all_null_for_well(name: str) -> Column:
    """Check whether the column is null in all of the well's rows."""
    return col(f"well_mean_{name}").isNull()


def fill_gaps(readings: Timeline, columns: Sequence[str]) -> Timeline:
    """Forward-fill nulls, then impute each well's leading nulls with the mean of the filled column."""
    sums = {f"_sum_{name}": col(name) for name in columns}
    counts = {f"_count_{name}": col(name).isNotNull().cast("int") for name in columns}
    imputed_columns = {
        name: coalesce(name, try_divide(f"_sum_{name}", f"_count_{name}"))
        for name in columns
    }
    return (
        readings.fill_forward(*columns)
        .total(**sums, **counts)
        .with_columns(imputed_columns)
        .drop(*sums, *counts)
    )
