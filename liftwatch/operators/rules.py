"""Engineering rules that override the classifier, evaluated on the columns of a half-hour summary."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from liftwatch.functions.numbers import (
    all_of,
    is_close,
    is_zero,
    is_zero_or_missing,
    or_zero,
)
from liftwatch.statuses import ELECTRICAL_PROBLEM_CODE, FULL_WATERCUT_CODE, SHUT_IN_CODE

DRIVE_CHANNELS = ("amps", "frequency")
GAUGE_CHANNELS = (
    "discharge_psi",
    "intake_temp",
    "motor_temp",
    "vibration",
    "virtual_rate",
)
_GAUGE_SLOPES = tuple(f"{channel}_slope" for channel in GAUGE_CHANNELS)

# Absolute tolerance for treating a water cut as 100 percent.
WATERCUT_TOLERANCE = 1e-6


def is_drive_stopped() -> Column:
    """Check whether a reading's drive current and frequency are both zero."""
    return all_of(col(name).eqNullSafe(0.0) for name in DRIVE_CHANNELS)


def is_drive_stopped_or_missing() -> Column:
    """Check whether a reading's drive current and frequency are each zero or null."""
    return all_of(or_zero(col(name)) == 0 for name in DRIVE_CHANNELS)


def shut_in_conditions() -> dict[str, Column]:
    """Return the main job's shut-in rule and its component flags. Nulls count as zero, so no flag is null.

    A well is shut in when its drive is off and the gauges either all read zero or still show a trend.
    Gauges stuck at non-zero values indicate a sensor failure instead.
    """
    drive_off = _all_columns_match(is_zero_or_missing, DRIVE_CHANNELS)
    all_zero = _all_columns_match(is_zero_or_missing, GAUGE_CHANNELS)
    any_trend = ~_all_columns_match(is_zero_or_missing, _GAUGE_SLOPES)
    return {
        "drive_off": drive_off,
        "all_zero": all_zero,
        "any_trend": any_trend,
        "shut_in": drive_off & (all_zero | any_trend),
    }


def shut_in_override() -> Column:
    """Return the shut-in code if the main job's only rule matches, otherwise null."""
    return when(shut_in_conditions()["shut_in"], SHUT_IN_CODE)


def is_full_watercut() -> Column:
    return is_close(col("wc"), 100.0, WATERCUT_TOLERANCE)


def full_rules_override() -> Column:
    """Return the override code from the full rule set, or null if no rule matches. Nulls never count as zero here.

    A daily water cut of 100 percent takes precedence. With the drive off, all-zero or varying gauges
    indicate a shut-in, and stuck gauges with no flow indicate a downhole electrical problem.
    """
    drive_off = _all_columns_match(is_zero, DRIVE_CHANNELS)
    gauges_healthy = _all_columns_match(is_zero, GAUGE_CHANNELS) | (
        col("n_varying") > 0
    )
    return (
        when(is_full_watercut(), FULL_WATERCUT_CODE)
        .when(drive_off & gauges_healthy, SHUT_IN_CODE)
        .when(
            drive_off & _all_columns_match(is_zero, ("virtual_rate", *_GAUGE_SLOPES)),
            ELECTRICAL_PROBLEM_CODE,
        )
    )


def _all_columns_match(
    predicate: Callable[[Column], Column], columns: Iterable[str]
) -> Column:
    return all_of(predicate(col(name)) for name in columns)
