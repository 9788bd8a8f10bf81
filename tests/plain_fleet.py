"""Training examples simple enough to verify every prediction by hand. Only the amps feature varies.

Below 30 amps the pressure is 1000 and the rate 500; above, they are 2000 and 1500. Constant amps are
classified as Running, a slope of about +1 per second as Low PI, and about -1 per second as Pump Wear.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

from liftwatch.schema import MEASURED_CHANNELS, SENSOR_HEADERS, TABLE_SCHEMAS
from tests.building import at, write_tables
from tests.odd_fleet import LABELS


def write_simple_fleet(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the training examples, status codes and given tables to a data folder, leaving other tables empty."""

    def make_examples(table_name: str, *pairs: tuple[float, float]) -> list[dict]:
        _, amps_col, *other_cols, label = TABLE_SCHEMAS[table_name]
        return [
            {amps_col: amps, **dict.fromkeys(other_cols, 0), label: value}
            for amps, value in pairs
            for _ in range(5)
        ]

    default_tables = {
        "pressure_examples": make_examples("pressure_examples", (10, 1000), (50, 2000)),
        "rate_examples": make_examples("rate_examples", (10, 500), (50, 1500)),
        "failure_examples": make_examples("failure_examples", (0, 0), (1, 1), (-1, 2)),
        "status_codes": [
            {"code": n, "status": LABELS[n], "recommendation": f"Advice {n}"}
            for n in range(13)
        ],
    }
    return write_tables(
        folder, **{**dict.fromkeys(TABLE_SCHEMAS, ()), **default_tables, **tables}
    )


def complete(time: str | None, amps: float | None, **overrides) -> dict:
    """Build a reading with every measured channel populated, then apply ``overrides``."""
    gauges = dict.fromkeys(MEASURED_CHANNELS, 1)
    return {
        "site_name": "Site",
        "uwi": "U",
        "reading_time": time,
        **gauges,
        "amps": amps,
        **overrides,
    }


def make_sensor_csv(*readings: Mapping) -> str:
    """Format readings as sensor CSV text, using the columns of the first reading."""

    def format_cell(name: str, value: object) -> str:
        return (
            "" if value is None else str(at(value) if name == "reading_time" else value)
        )

    rows = [
        [format_cell(name, reading[name]) for name in readings[0]]
        for reading in readings
    ]
    return "\n".join(map(",".join, [map(SENSOR_HEADERS.get, readings[0]), *rows]))


def make_status_rows(well: str = "W-1", **times_by_status: str) -> list[dict]:
    """Build status log rows, e.g. ``make_status_rows(Low_PI="00:00, 00:30")``."""
    labels = {label.replace(" ", "_").replace("-", "_"): label for label in LABELS}
    return [
        {"well": well, "window_start": time, "status": labels.get(status, status)}
        for status, times in times_by_status.items()
        for time in times.split(", ")
    ]
