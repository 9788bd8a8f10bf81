"""Tests that approximate quantiles have a rank error below one percent."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from liftwatch.plans.profiles import channel_quantiles_approx, median_interval_approx
from liftwatch.settings import SEGMENT_ROWS
from tests.building import at, collect_rows, write_tables


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(6)
    return [
        {
            "well": well,
            "reading_time": rng.choice(
                [None, at("02:30"), *[at("12:00") + timedelta(days=rng.random())] * 8]
            ),
            "amps": rng.choice(
                [None, math.nan, math.inf, 0.0, *[rng.lognormvariate(0, 3)] * 6]
            ),
        }
        for well in ["BIG"] * 20_000 + ["SMALL"] * 7
    ]


def assert_near_quantile(estimate: float, values: list[float], quantile: float) -> None:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.01) * n))
    max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_channel_quantiles_are_within_tolerance(spark, tmp_path, readings):
    result = collect_rows(
        channel_quantiles_approx(spark, write_tables(tmp_path, pump_readings=readings))
    )
    assert [row[:2] for row in result] == [("BIG", "amps"), ("SMALL", "amps")]
    for well, _, n, *estimates in result:
        values = [
            row["amps"]
            for row in readings
            if row["well"] == well and row["amps"] is not None
        ]
        values = list(filter(math.isfinite, values))
        assert n == len(values)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_near_quantile(estimate, values, quantile)


def test_daily_median_intervals_are_within_tolerance(
    spark, configure, tmp_path, readings
):
    configure(SEGMENT_ROWS, 1000)
    intervals = defaultdict(list)
    for well in ("BIG", "SMALL"):
        times = sorted(
            row["reading_time"]
            for row in readings
            if row["well"] == well and row["reading_time"]
        )
        for previous, current in pairwise(times):
            intervals[well, current.date()].append(
                (current - previous) / timedelta(minutes=1)
            )
    result = collect_rows(
        median_interval_approx(spark, write_tables(tmp_path, pump_readings=readings))
    )
    assert {(well, day): n for well, day, n, _ in result} == {
        key: len(values) for key, values in intervals.items()
    }
    for well, day, _, estimate in result:
        assert_near_quantile(estimate, intervals[well, day], 0.5)
