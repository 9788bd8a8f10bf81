"""Generate a small fleet dataset covering edge cases. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from liftwatch.schema import (
    CHANNELS,
    MEASURED_CHANNELS,
    PRODUCTION_NUMERIC_COLUMNS,
    SENSOR_HEADERS,
    SLOPES,
    TABLE_SCHEMAS,
)
from tests.building import at, write_tables

WELLS = ["BIG-1", "big-1", "BIG-1 ", "A/B=1%", "007", "Ø–井", "", 'say "hi", twice\n']
LABELS = [
    "Running",
    "Low PI",
    "Pump Wear",
    "Tubing Leak",
    "Higher PI",
    "Increase in Frequency",
    "Open Choke",
    "Increase in Watercut",
    "Sand Ingestion",
    "Closed Valve",
    "Electrical Downhole Problem",
    "Shut-in",
    "100% Watercut",
]
CHANNEL_BASELINES = dict(zip(CHANNELS, (40, 50, 500, 1800, 190, 240, 0.3, 1200)))
START = at("2025-03-29 21:00")

_TIME_CELLS = [
    "3/30/2025 2:05",
    "03/30/2025 02:40",
    "2025-02-30 01:00:00",
    "2025-03-30",
    " 2025-03-30 01:00:00",
    "x",
]
_NON_NUMERIC_CELLS = ["", '""', "NA", "NaN", "inf", "1e999", "1d", "0x1F", '"1,200"']
_NUMBER_CELLS = [" 4.5 ", '"7.25"', "1.5E2", "-.5", "+3.", *_NON_NUMERIC_CELLS]
_SHEET_CELLS = [
    None,
    "-",
    "S/I",
    "12,340\xa0",
    "100 %",
    "100.0009",
    "100.0011",
    "#DIV/0!",
    "12-15",
    "-3.5 ",
    "1.2.3",
]
_SHEET_DATES = [
    "29-Mar-25",
    "30-MAR-25",
    "30-mar-25",
    "07-Mar-99",
    "31-Feb-25",
    "30-Mar-25 ",
    "30-March-25",
    None,
]


def write_edge_case_fleet(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    overrides = {0: " ", 10: None, 12: None}
    return write_tables(
        folder,
        pump_readings=_generate_readings(rng),
        uploads=[
            *_generate_uploads(rng),
            *_generate_complete_uploads(random.Random(seed)),
        ],
        daily_production=_generate_production(rng),
        status_log=_generate_status_log(rng),
        rate_logs=_generate_flow_tests(rng),
        rate_files=[
            {"file_name": f"{well}.csv", "csv_text": _generate_rate_file(rng)}
            for well in WELLS[:6]
        ],
        zoom_requests=[
            {
                "well": rng.choice([*WELLS, "NOWHERE"]),
                "zoom_start": _random_window_start(rng),
                "zoom_end": _random_window_start(rng),
            }
            for _ in range(150)
        ],
        pressure_examples=_examples(rng, "pressure_examples"),
        rate_examples=_examples(rng, "rate_examples"),
        failure_examples=_examples(rng, "failure_examples"),
        status_codes=[
            {
                "code": code,
                "status": label,
                "recommendation": overrides.get(
                    code, f'Look at "{label}",\nthen report. '
                ),
            }
            for code, label in enumerate(LABELS)
        ],
    )


def _random_window_start(rng: random.Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.05
        else START + timedelta(minutes=30 * rng.randrange(20))
    )


def _random_channel_value(rng: random.Random, channel: str) -> float | None:
    if rng.random() < 0.06:
        return rng.choice([None, None, math.nan, math.inf, -math.inf, -999.25])
    return round(CHANNEL_BASELINES[channel] * rng.uniform(0.9, 1.1), 3)


def _generate_readings(rng: random.Random) -> list[dict]:
    missing_channels = {
        "big-1": "virtual_rate",
        "BIG-1 ": "discharge_psi",
        "007": "frequency",
        "": "virtual_rate",
    }
    stopped = {"amps": 0.0, "frequency": -0.0, "virtual_rate": 0.0}
    states = [
        {},
        {},
        {},
        stopped,
        {**CHANNEL_BASELINES, **stopped},
        dict.fromkeys(CHANNELS, 0.0),
        dict.fromkeys(CHANNELS),
    ]

    def make_reading(well: str, time: datetime | None, state: dict) -> dict:
        values = {
            channel: _random_channel_value(rng, channel) for channel in CHANNELS
        } | state
        site = rng.choice([well] * 8 + [well.lower(), f" {well} ", "", None])
        available_values = {
            name: value
            for name, value in values.items()
            if name != missing_channels.get(well)
        }
        return {
            "well": well,
            "site_name": site,
            "uwi": "#1\\",
            "reading_time": time,
            **available_values,
        }

    rows = []
    for half_hour in range(16):
        for well in WELLS:
            state, start = rng.choice(states), START + timedelta(minutes=30 * half_hour)
            offsets = [
                0,
                0,
                600,
                1799.999999,
                rng.randrange(1800),
                rng.uniform(0, 1800),
            ]
            sampled_offsets = sorted(
                rng.sample(offsets, rng.choice([0, 1, 2, 3, 3, 4]))
            )
            rows += [
                make_reading(well, start + timedelta(seconds=offset), state)
                for offset in sampled_offsets
            ]
    # Add skew: one repeated timestamp and null timestamps together account for over a third of the rows.
    rows += [
        make_reading("BIG-1", time, {}) for time in [at("02:30")] * 120 + [None] * 80
    ]
    rows += [make_reading("UNTIMED", None, {}), make_reading("SINGLE", at("02:00"), {})]
    rows += [
        make_reading("OLD", at(time), {})
        for time in ("1969-12-30 23:50", "1969-12-31 23:50", "1970-01-01 23:50:01")
    ]
    for _ in range(40):
        rows.append(rows.pop(rng.randrange(len(rows))))
    return rows


def _generate_status_log(rng: random.Random) -> list[dict]:
    statuses = (
        ["Running"] * 4
        + ["Shut-in"] * 3
        + ["Low PI", "Low PI", LABELS[7], LABELS[10], "shut-in", "é", "", None]
    )
    rows = [
        {
            "well": rng.choice(WELLS),
            "window_start": _random_window_start(rng),
            "status": rng.choice(statuses),
        }
        for _ in range(170)
    ]
    unaligned_row = {
        "well": "007",
        "window_start": at("02:44:59.5"),
        "status": "Shut-in",
    }
    return [
        *rows,
        unaligned_row,
        *[{"well": "BIG-1", "window_start": at("02:00"), "status": "Shut-in"}] * 90,
    ]


def _generate_production(rng: random.Random) -> list[dict]:
    def random_cells() -> dict:
        return {name: rng.choice(_SHEET_CELLS) for name in PRODUCTION_NUMERIC_COLUMNS}

    return [
        {
            "well": rng.choice(WELLS),
            "prod_date": rng.choice(_SHEET_DATES),
            **random_cells(),
        }
        for _ in range(80)
    ]


def _generate_flow_tests(rng: random.Random) -> list[dict]:
    def random_gauges() -> dict:
        gauges = {name: _random_channel_value(rng, name) for name in MEASURED_CHANNELS}
        return dict.fromkeys(gauges, 0.0) if rng.random() < 0.35 else gauges

    rates = (_random_channel_value(rng, "virtual_rate") for _ in range(150))
    return [
        dict(
            random_gauges(),
            well=rng.choice(WELLS),
            reading_time=_random_window_start(rng),
            observed_rate=rate,
        )
        for rate in rates
    ]


def _examples(rng: random.Random, table_name: str) -> list[dict]:
    """Generate each training point three times with random labels, so most nearest-neighbour searches hit ties."""
    _, *features, label = TABLE_SCHEMAS[table_name]

    def random_feature_value(feature: str) -> float:
        return (
            rng.gauss(0, 0.05)
            if feature in SLOPES
            else CHANNEL_BASELINES[feature] * rng.uniform(0.8, 1.2)
        )

    points = [
        {feature: random_feature_value(feature) for feature in features}
        for _ in range(15)
    ]
    ids = rng.sample(range(1000), 3 * len(points))
    labels = (
        rng.choice([0, 0, 1, 1, 2, 9]) if label == "failure" else rng.uniform(500, 2500)
        for _ in ids
    )
    return [
        {"example_id": example_id, **point, label: value}
        for example_id, point, value in zip(ids, points * 3, labels)
    ]


def _file(rng: random.Random, header: list[str], rows: list[list[str]]) -> str:
    def maybe_corrupt(cells: list[str]) -> str:
        line = ",".join(cells)
        return rng.choice(
            [line] * 12
            + ["", line + ",extra", line + '"', ",".join(cells[:-2]), ",".join(header)]
        )

    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + newline.join([",".join(header), *map(maybe_corrupt, rows)])
        + rng.choice(["", newline])
    )


def _random_time_cell(rng: random.Random) -> str:
    valid_time = at("01:00") + timedelta(seconds=rng.randrange(10_000))
    return rng.choice(_TIME_CELLS) if rng.random() < 0.3 else str(valid_time)


def _random_number_cell(rng: random.Random, channel: str) -> str:
    return (
        rng.choice(_NUMBER_CELLS)
        if rng.random() < 0.3
        else f"{CHANNEL_BASELINES[channel] * rng.uniform(0.9, 1.1):.2f}"
    )


def _generate_sensor_file(rng: random.Random, n_lines: int) -> str:
    columns = [
        *rng.sample(list(SENSOR_HEADERS), rng.randint(9, 11)),
        "amps",
        "slope",
        "notes",
    ][: rng.randint(9, 14)]
    header = [
        {**SENSOR_HEADERS, "slope": '"Slope"', "notes": '"État, ""Crew"" Notes"'}[name]
        for name in columns
    ]

    def random_cell(name: str) -> str:
        if name in ("site_name", "uwi", "notes"):
            return rng.choice(["W 1", " padded ", '"a, ""b"""', ""])
        return (
            _random_time_cell(rng)
            if name == "reading_time"
            else _random_number_cell(
                rng, name if name in CHANNEL_BASELINES else "vibration"
            )
        )

    return _file(
        rng, header, [[random_cell(name) for name in columns] for _ in range(n_lines)]
    )


def _generate_production_file(rng: random.Random) -> str:
    header = [
        "Date",
        *"ABCDEFG",
        rng.choice(["WC", "WC", "wc"]),
        "",
        "CUMM OIL",
        "CUMM OIL",
    ][: rng.choice([12, 12, 9])]
    choices = [_SHEET_DATES, *[_SHEET_CELLS] * (len(header) - 1)]
    return _file(
        rng,
        header,
        [[f'"{rng.choice(cells) or ""}"' for cells in choices] for _ in range(8)],
    )


def _generate_rate_file(rng: random.Random) -> str:
    n_cols = rng.choice([8, 9, 9, 9, 10])
    rows = [
        [
            _random_time_cell(rng),
            *(_random_number_cell(rng, "virtual_rate") for _ in range(n_cols - 1)),
        ]
        for _ in range(12)
    ]
    return _file(rng, [""] * n_cols, rows)


def _generate_uploads(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        None,
        "",
        "\ufeff",
        "\r\nReading Time\n2025-03-30 01:00:00",
        "Reading Time",
        'Reading Time,"x\n1,2',
    ]
    texts = [*edge_cases, *(_generate_sensor_file(rng, 25) for _ in range(14))]
    rng.shuffle(texts)
    uploads = [
        {
            "well": rng.choice(WELLS),
            "uploaded_at": rng.choice(["02:30", "03:30", "08:00"]),
            "sensor_csv": text,
            "prod_csv": rng.choice(
                [
                    None,
                    "",
                    _generate_production_file(rng),
                    _generate_production_file(rng),
                ]
            ),
        }
        for text in texts
    ]
    return [
        *uploads,
        {
            "well": "LONG",
            "uploaded_at": "09:00",
            "sensor_csv": _generate_sensor_file(rng, 1100),
        },
    ]


def _generate_complete_uploads(rng: random.Random) -> list[dict]:
    """Generate uploads complete enough for the staged jobs, with running, stopped and flatlined data over two days."""

    def generate_csv(columns: list[str]) -> str:
        rows = []
        for half_hour in range(12):
            stopped = {"amps": 0, "frequency": 0}
            state = rng.choice([{}, {}, stopped, {**CHANNEL_BASELINES, **stopped}])
            for minute in range(0, 30, 5):
                values = {
                    channel: _random_channel_value(rng, channel) for channel in CHANNELS
                } | state
                values["reading_time"] = START + timedelta(
                    minutes=30 * half_hour + minute
                )
                rows.append([str(values.get(name, "W 1")) for name in columns])
        return _file(rng, [SENSOR_HEADERS[name] for name in columns], rows)

    production_csv = "Date,WC\n29-Mar-25,100 %\n30-Mar-25,-\n30-Mar-25,100"
    columns_without_discharge = [
        name for name in SENSOR_HEADERS if name != "discharge_psi"
    ]
    return [
        {
            "well": "FULL",
            "uploaded_at": "08:00",
            "sensor_csv": "",
            "prod_csv": production_csv,
        },
        {
            "well": "FULL",
            "uploaded_at": "09:00",
            "sensor_csv": generate_csv(list(SENSOR_HEADERS)),
        },
        {
            "well": "UNGAUGED",
            "uploaded_at": "09:00",
            "sensor_csv": generate_csv(columns_without_discharge),
        },
    ]
