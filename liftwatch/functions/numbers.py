"""Numeric and logical helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, when

# Absolute tolerance for comparisons with zero, and relative tolerance for nonzero targets.
ZERO_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def or_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def is_close(value: Column, target: float, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Check whether the value is within tolerance of the target. Return false for null."""
    return coalesce(
        F.abs(value - target) <= tolerance + RELATIVE_TOLERANCE * abs(target),
        lit(False),
    )


def is_zero(value: Column) -> Column:
    return is_close(value, 0.0)


def is_zero_or_missing(value: Column) -> Column:
    return is_zero(or_zero(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(values: Iterable[Column]) -> Column:
    return reduce(operator.add, values)


def count_true(conditions: Iterable[Column]) -> Column:
    return sum_of(condition.cast("int") for condition in conditions)


def map_values(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up the key in a small mapping, falling back to ``default``."""
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items()),
        lit(default),
    )


def four_decimals(value: Column) -> Column:
    """Format the value with exactly four decimals and no exponent. Only very large values use the slower formatter."""
    as_decimal = value.try_cast("decimal(18, 4)").cast("string")
    return coalesce(as_decimal, when(value.isNotNull(), format_string("%.4f", value)))
