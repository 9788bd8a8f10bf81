"""Rolling means and standard deviations over a fixed number of readings.

Spark recomputes a sliding window frame for every row. This module instead doubles the frame repeatedly
by merging each row's moments with those of the preceding frame, so the cost per row is logarithmic
in the frame size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, greatest, isnotnull, lag, lit, sqrt, when

from liftwatch.functions.numbers import or_zero
from liftwatch.operators.timeline import Timeline


def with_rolling_statistics(
    readings: Timeline, columns: Sequence[str], n_readings: int
) -> Timeline:
    """Add ``<column>_mean_<n>`` and ``<column>_std_<n>`` over a trailing window of ``n_readings``, ignoring nulls."""
    if n_readings < 1:
        raise ValueError("A frame needs at least one reading")
    row_moments = {name: _Moments.of_value(name) for name in columns}
    frame_moments = {name: _Moments.in_columns("_frame", name) for name in columns}
    merged_moments = {
        name: frame_moments[name].merged(_Moments.in_columns("_earlier", name))
        for name in columns
    }

    def compute_statistics(df: DataFrame, window: WindowSpec) -> DataFrame:
        def extend_frame(
            moments_df: DataFrame, source_moments: Mapping[str, _Moments], offset: int
        ) -> DataFrame:
            lagged_moments = {
                name: moments.lagged(offset, window)
                for name, moments in source_moments.items()
            }
            return _with_moments(
                _with_moments(moments_df, "_earlier", lagged_moments),
                "_frame",
                merged_moments,
            )

        moments_df, frame_size = _with_moments(df, "_frame", row_moments), 1
        for bit in f"{n_readings:b}"[1:]:
            moments_df, frame_size = (
                extend_frame(moments_df, frame_moments, frame_size),
                2 * frame_size,
            )
            if bit == "1":
                moments_df, frame_size = (
                    extend_frame(moments_df, row_moments, frame_size),
                    frame_size + 1,
                )
        means = (
            frame_moments[name].average().alias(f"{name}_mean_{n_readings}")
            for name in columns
        )
        stddevs = (
            frame_moments[name].deviation().alias(f"{name}_std_{n_readings}")
            for name in columns
        )
        return moments_df.select(*df.columns, *means, *stddevs)

    return readings.look_back(n_readings - 1, compute_statistics)


class _Moments(NamedTuple):
    """The count, mean and sum of squared deviations of a sample. All are 0 for an empty sample."""

    n: Column
    mean: Column
    squares: Column

    @classmethod
    def of_value(cls, name: str) -> _Moments:
        return cls(isnotnull(name).cast("double"), or_zero(col(name)), lit(0.0))

    @classmethod
    def in_columns(cls, prefix: str, name: str) -> _Moments:
        return cls(*(col(f"{prefix}_{field}_{name}") for field in cls._fields))

    def lagged(self, offset: int, window: WindowSpec) -> _Moments:
        return _Moments(*(lag(column, offset, 0.0).over(window) for column in self))

    def merged(self, other: _Moments) -> _Moments:
        """Merge using the Chan-Golub-LeVeque pairwise update, which gives exactly zero variance for equal values."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weighted_delta = delta * (other.n / greatest(n, lit(1.0)))
        return _Moments(
            n,
            self.mean + weighted_delta,
            self.squares + other.squares + delta * weighted_delta * self.n,
        )

    def average(self) -> Column:
        return when(self.n > 0, self.mean)

    def deviation(self) -> Column:
        return when(self.n > 1, sqrt(self.squares / (self.n - 1)))


def _with_moments(
    df: DataFrame, prefix: str, moments: Mapping[str, _Moments]
) -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}_{field}_{name}": value
            for name in moments
            for field, value in moments[name]._asdict().items()
        }
    )
