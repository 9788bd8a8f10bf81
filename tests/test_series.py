"""Tests for slopes, time grids and gap filling on time series small enough to verify by hand."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from liftwatch.operators import half_hours, trends
from liftwatch.operators.filling import fill_gaps
from liftwatch.operators.rolling import with_rolling_statistics
from liftwatch.operators.statistics import with_zscores
from liftwatch.operators.timeline import Timeline
from liftwatch.settings import SEGMENT_ROWS
from tests.building import at, collect_column, collect_rows, series, table

HOUR = timedelta(hours=1)


def test_half_hour_slopes(spark):
    readings = series(
        spark,
        "amps",
        *[("00:00", 1.0), ("00:10", None), ("00:20", 13.0)],
        *[("00:30", 5.0)],
        *[
            ("01:00:00.1", 1.0),
            ("01:00:00.1", 2.0),
            ("01:00:00.1", 4.0),
            ("01:10", None),
        ],
        *[("01:30", 0.1), ("01:31", 0.1), ("01:47", 0.1)],
        *[("02:29:59.999998", 1.0), ("02:29:59.999999", 2.0)],
        (None, 99.0),
    )
    slopes = collect_column(
        half_hours.window_slopes(readings), "amps_slope", "window_start"
    )
    assert slopes == approx([0.01, None, None, 0.0, 1e6], abs=1e-12)


def test_slopes_are_invariant_to_time_and_value_offsets(spark):
    rng = random.Random(3)
    points = [
        (timedelta(seconds=rng.uniform(0, 1800)), rng.random()) for _ in range(50)
    ]
    expected = np.polyfit(
        [offset.total_seconds() for offset, _ in points],
        [value for _, value in points],
        1,
    )[0]
    for start, baseline in (("2025-03-30 02:00", 0.0), ("1960-01-01 00:30", 1e6)):
        readings = series(
            spark,
            "amps",
            *((at(start) + offset, baseline + value) for offset, value in points),
        )
        assert half_hours.window_slopes(readings).first().amps_slope == approx(
            expected, abs=1e-12
        )


def test_leading_nulls_are_imputed_with_mean_after_forward_fill(spark):
    readings = series(
        spark, "amps", ("01:00", None), ("02:00", 1.0), (None, None), ("03:00", 4.0)
    )
    filled_df = fill_gaps(Timeline.of(readings), ["amps", "vibration"]).rows
    assert collect_column(filled_df, "amps") == [3, 1, 4, 4]
    assert collect_column(filled_df, "vibration") == [None] * 4


@pytest.mark.parametrize("n", [1, 2, 7, 24])
def test_rolling_statistics_match_pandas(spark, n):
    rng = random.Random(n)
    values = [rng.choice([None, rng.random(), rng.random()]) for _ in range(60)]
    readings = series(spark, "amps", *((None, value) for value in values))
    result = (
        with_rolling_statistics(Timeline.of(readings), ["amps"], n)
        .rows.orderBy("reading_id")
        .toPandas()
    )
    expected = pd.Series(values, dtype=float).rolling(n, min_periods=1)
    np.testing.assert_allclose(result[f"amps_mean_{n}"], expected.mean(), atol=1e-12)
    np.testing.assert_allclose(result[f"amps_std_{n}"], expected.std(), atol=1e-9)


def test_spike_outside_window_frame_does_not_affect_rolling_statistics(spark):
    readings = series(spark, "amps", (None, 1e15), *[(None, 0.1)] * 24)
    last_row = (
        with_rolling_statistics(Timeline.of(readings), ["amps"], 24)
        .rows.where("reading_id = 25")
        .first()
    )
    assert (last_row.amps_mean_24, last_row.amps_std_24) == (0.1, 0.0)


def test_zscores(spark):
    readings = table(
        spark,
        "pump_readings",
        ({"amps": amps, "vibration": 0.1} for amps in (1.0, 2.0, 3.0, None)),
    )
    zscores_df = with_zscores(readings, ["amps", "vibration"])
    assert collect_rows(zscores_df, "amps_z", "vibration_z") == [
        (-1, 0),
        (0, 0),
        (1, 0),
        (None, 0),
    ]


def test_point_slope_is_zero_after_gap_longer_than_one_day(spark):
    readings = series(
        spark,
        "amps",
        *[
            ("00:00", 0.0),
            ("00:00", 5.0),
            ("00:02", 9.0),
            ("00:03", None),
            ("00:04", 1.0),
        ],
        *[("2025-03-31 00:04", 1441.0), ("2025-04-01 00:04:00.000001", 0.0)],
    )
    assert collect_column(
        trends.compute_point_slopes(readings, "amps").rows, "point_slope"
    ) == [0, 0, 2, 0, 0, 1, 0]


def test_smoothing_window_size_is_computed_per_well(spark):
    rng = random.Random(4)
    window_sizes = {3600: 1, 900: 2, 600: 3, 450: 4, 301: 5, 60: 30, 0.001: 1_800_000}
    values = {gap: [rng.uniform(0, 100) for _ in range(12)] for gap in window_sizes}
    rows = [
        {
            "well": str(gap),
            "reading_time": at("00:00") + timedelta(seconds=gap * i),
            "amps": value,
        }
        for gap in window_sizes
        for i, value in enumerate(values[gap])
    ]
    expected = []
    for gap, k in window_sizes.items():
        slopes = [0, *np.diff(values[gap]) / (gap / 60)]
        expected += [
            sum(slopes[max(0, i - k // 2) : i + (k - 1) // 2 + 1]) / k
            for i in range(12)
        ]
    readings = table(spark, "pump_readings", rows)
    smoothed_rows = collect_rows(
        trends.smoothed_slopes(readings, "amps"), "reading_id", "k", "smoothed_slope"
    )
    assert [k for _, k, _ in smoothed_rows[::12]] == list(window_sizes.values())
    assert [slope for *_, slope in smoothed_rows] == approx(expected)


def test_smoothing_window_uses_exact_median_gap_and_spans_segment_boundaries(
    spark, configure
):
    configure(SEGMENT_ROWS, 30)
    rng = random.Random(6)
    gaps_by_window_size = {
        30: [0, 0, 900],
        20: [0, 180],
        6: [100, 199, 401, 440],
        4: [100, 361, 440, 4000],
        1: [],
    }
    gaps_by_window_size |= {
        k: [1800 // k - rng.randrange(2) for _ in range(100)] for k in (2, 7, 29)
    }
    rows, expected = [], []
    for k, gaps in gaps_by_window_size.items():
        values = [rng.uniform(0, 100) for _ in range(len(gaps) + 1)]
        times = (
            at("00:00") + timedelta(seconds=int(second))
            for second in np.cumsum([0, *gaps])
        )
        rows += [
            {"well": str(k), "reading_time": time, "amps": value}
            for time, value in zip(times, values)
        ]
        slopes = [
            0,
            *(
                60 * delta / gap if gap else 0
                for delta, gap in zip(np.diff(values), gaps)
            ),
        ]
        expected += [
            (k, sum(slopes[max(0, i - k // 2) : i + (k + 1) // 2]) / k)
            for i in range(len(values))
        ]
    smoothed_df = trends.smoothed_slopes(table(spark, "pump_readings", rows), "amps")
    assert [
        row[1:]
        for row in collect_rows(smoothed_df, "reading_id", "k", "smoothed_slope")
    ] == list(map(approx, expected))


def test_smoothing_handles_burst_larger_than_one_segment(spark, configure):
    configure(SEGMENT_ROWS, 50)
    values = np.random.default_rng(5).uniform(0, 100, size=400)
    times = (at("00:00") + timedelta(seconds=3 * i) for i in range(400))
    readings = series(spark, "amps", *zip(times, values))
    slopes = [0, *np.diff(values) * 20]
    expected = [sum(slopes[max(0, i - 300) : i + 300]) / 600 for i in range(400)]
    assert collect_column(
        trends.smoothed_slopes(readings, "amps"), "smoothed_slope"
    ) == approx(expected)


def test_rolling_slopes(spark):
    points = [
        ("00:00:00", None),
        ("00:00:01", 2.0),
        ("00:00:02", 4.0),
        ("00:00:03", 6.0),
        *[("00:00:03", 6.0)] * 2,
    ]
    readings = series(spark, "amps", *points)
    assert collect_column(
        trends.compute_rolling_slopes(readings, "amps"), "slope"
    ) == approx([0, 0, None, 2, 2, None])
    positional_slopes = trends.compute_rolling_slopes(
        readings.drop("reading_time"), "amps"
    )
    assert collect_column(positional_slopes, "slope") == approx([0, 0, None, 2, 1, 0])
