"""Tests that finalizing half-hour windows from partial aggregates matches row-by-row processing."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from liftwatch.settings import BROADCAST_BYTES
from liftwatch.streaming.sealing import late_readings, live_sealed_half_hours
from tests.building import at, collect_rows, table
from tests.measuring import measure_shuffle


def test_on_time_readings_are_not_shuffled(spark, tmp_path):
    rows = [
        {"reading_time": at("00:00") + timedelta(seconds=3 * i), "amps": 2}
        for i in range(3000)
    ]
    readings = table(spark, "pump_readings", rows)
    live_table = live_sealed_half_hours(readings, str(tmp_path))
    assert (
        measure_shuffle(spark, lambda: live_table.handle(readings, 0)).shuffled_rows
        < 300
    )
    assert collect_rows(live_table.read(), "n_readings", "amps") == [(600, 2)] * 4


@pytest.mark.parametrize(
    ("minutes", "broadcast_bytes"), [(10, 0), (0, 1 << 20), (45, 1 << 20)]
)
def test_late_readings_match_row_by_row_processing(
    spark, configure, tmp_path, minutes, broadcast_bytes
):
    rng = random.Random(minutes)
    rows = []
    late_ids = []
    max_event_times = {}
    window_values = defaultdict(list)
    close_offset = timedelta(minutes=30 + minutes)
    for reading_id in range(300):
        well = rng.choice("ABC")
        delay_steps = rng.choice([0, 0, 0, 1, 2, 4, 7, 12, 20])
        time = at("1969-12-31 20:00") + timedelta(
            minutes=5 * (reading_id // 3 - delay_steps)
        )
        rows.append(
            {
                "reading_id": reading_id,
                "well": well,
                "reading_time": time,
                "amps": reading_id,
            }
        )
        max_event_times[well], start = max(
            max_event_times.get(well, time), time
        ), time.replace(minute=time.minute // 30 * 30)
        (
            late_ids
            if max_event_times[well] >= start + close_offset
            else window_values[well, start]
        ).append(reading_id)
    expected = [
        (*key, len(values), sum(values) / len(values))
        for key, values in window_values.items()
        if max_event_times[key[0]] >= key[1] + close_offset
    ]

    configure(BROADCAST_BYTES, broadcast_bytes)
    batches = [
        table(spark, "pump_readings", batch_rows)
        for batch_rows in (rows[:140], rows[140:])
    ]
    live_table = live_sealed_half_hours(
        batches[0], str(tmp_path), timedelta(minutes=minutes)
    )
    for batch_id, batch_df in enumerate(batches):
        live_table.handle(batch_df, batch_id)
    assert collect_rows(
        live_table.read(), "well", "window_start", "n_readings", "amps"
    ) == sorted(expected)
    assert collect_rows(
        late_readings(batches[0], str(tmp_path)).read(), "reading_id"
    ) == [(reading_id,) for reading_id in late_ids]
