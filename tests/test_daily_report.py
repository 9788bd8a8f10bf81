"""Tests that the streaming event report emits each day once and then evicts its state."""

from __future__ import annotations

from functools import partial

from liftwatch.models.neighbours import build_failure_model
from liftwatch.streaming.daily_report import live_daily_report
from liftwatch.streaming.jobs import stream_event_report
from tests.building import at, collect_rows
from tests.feeding import StreamFeeder
from tests.plain_fleet import complete, write_simple_fleet


def test_watermark_closes_day_for_all_wells_and_evicts_state(spark, tmp_path):
    def count_state_rows() -> list[int]:
        state_dfs = (
            spark.read.load(f"{tmp_path}/checkpoint", "statestore", operatorId=i)
            for i in range(2)
        )
        return sorted(df.count() for df in state_dfs)

    job = partial(
        live_daily_report,
        failure=build_failure_model(spark, write_simple_fleet(tmp_path / "in")),
    )
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", job)
    steady = complete("02:00", 50)
    rising = complete("02:30:00", 40)
    stopped = {"reading_time": "23:00", "amps": 0}
    midnight_readings = [
        complete("23:59:40", 40),
        complete("2025-03-31 00:09:59.999", 50, well="W-2"),
    ]
    assert (
        collect_rows(
            feeder.send(
                steady, rising, complete("02:30:10", 50), stopped, *midnight_readings
            )
        )
        == []
    )
    assert count_state_rows() == [1, 2]

    # The late reading makes Low PI the day's most frequent status, which breaks the ties in both blocks.
    closing_batch = complete("23:59:50", 50), complete(
        "2025-03-31 00:10", 50, well="W-2"
    )
    expected = [
        ("W-1", at("00:00"), at("03:00"), 2, "Low PI", 1),
        ("W-1", at("21:00"), at("2025-03-31"), 2, "Low PI", 2),
    ]
    assert collect_rows(feeder.send_with_a_crash(*closing_batch)) == expected
    assert collect_rows(feeder.send(complete("12:00", 50))) == expected
    assert count_state_rows() == [0, 1]


def test_incremental_runs_include_late_and_pre_epoch_readings(spark, tmp_path):
    def run_report(*times: str | None) -> list[tuple]:
        data_dir = write_simple_fleet(
            tmp_path / "in", pump_readings=[complete(time, 50) for time in times]
        )
        report_df = stream_event_report(
            spark, data_dir, output_dir=f"{tmp_path}/out", delay_minutes=120, n_loads=1
        )
        return collect_rows(report_df, "group_start", "n_windows")

    initial_times = None, "1969-07-20 20:17", "23:40", "2025-03-31 00:30"
    assert run_report(*initial_times) == [(at("1969-07-20 18:00"), 1)]
    assert run_report(*initial_times, "23:10", "2025-03-31 02:00") == [
        (at("1969-07-20 18:00"), 1),
        (at("21:00"), 2),
    ]
