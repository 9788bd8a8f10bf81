"""Tests for the report, production and file jobs, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from liftwatch.plans import (
    charts,
    conditions,
    exports,
    ingest,
    production,
    profiles,
    reports,
)
from liftwatch.schema import SENSOR_HEADERS
from tests.building import at, collect_rows
from tests.plain_fleet import make_status_rows, write_simple_fleet

DAY = date(2025, 3, 30)
NEXT_DAY = date(2025, 3, 31)
# The blocks of the first day are Shut-in, Low PI, Running and Low PI. The next day has Pump Wear and Low PI.
# In the first day's last block, Low PI ties with Shut-in and wins because it is more frequent that day.
STATUS_LOG = make_status_rows(
    Shut_in="00:00, 21:00",
    Low_PI="03:00, 03:00, 06:00, 23:30, 2025-03-31 09:00",
    Running="06:30, 07:00",
    Pump_Wear="2025-03-31 00:00",
)


def test_detected_events(run):
    assert run(reports.detected_events, "label", status_log=STATUS_LOG) == [
        ("2025-03-30 00:00:00–03:00:00: Shut-in",),
        ("2025-03-30 03:00:00–06:00:00: Low PI",),
        ("2025-03-30 21:00:00–00:00:00: Low PI",),
        ("2025-03-31 00:00:00–03:00:00: Pump Wear",),
        ("2025-03-31 09:00:00–12:00:00: Low PI",),
    ]


def test_daily_summary_breaks_ties_by_earliest_event(run):
    running_rows = make_status_rows("QUIET", Running="00:00")
    expected = [("W-1", DAY, 3, "Low PI"), ("W-1", NEXT_DAY, 2, "Pump Wear")]
    assert (
        run(reports.daily_event_summary, status_log=STATUS_LOG + running_rows)
        == expected
    )


def test_status_distribution(run):
    assert run(reports.status_distribution, status_log=STATUS_LOG) == [
        ("W-1", "Low PI", 3, 50, 60, 1),
        ("W-1", "Pump Wear", 1, 100 / 6, 20, 4),
        ("W-1", "Running", 1, 100 / 6, None, 3),
        ("W-1", "Shut-in", 1, 100 / 6, 20, 2),
    ]


def test_majority_rule_ignores_shut_in_at_50_percent_and_combines_problem_counts(run):
    log = make_status_rows(
        Shut_in="00:00",
        Running="00:30, 03:00, 03:30",
        Pump_Wear="04:00",
        Low_PI="04:30",
    )
    expected = [("W-1", "Pump Wear", 1, 50, 100, 2), ("W-1", "Running", 1, 50, None, 1)]
    assert run(reports.majority_status_distribution, status_log=log) == expected


def test_attention_ranking_keeps_top_ten_wells_per_day(run):
    log = [
        row for well in "ABCDEFGHIJ" for row in make_status_rows(well, Low_PI="00:00")
    ]
    log += make_status_rows(
        "Y", Low_PI="00:00, 03:00", Running="03:30, 04:00"
    ) + make_status_rows("Z", Shut_in="00:00, 03:00")
    ranking = run(reports.fleet_attention_ranking, status_log=log)
    tied_rows = [
        (DAY, rank, well, 1, 1) for rank, well in enumerate("ABCDEFGH", start=3)
    ]
    assert ranking == [(DAY, 1, "Z", 2, 2), (DAY, 2, "Y", 1, 2), *tied_rows]


def test_misspelled_status_counts_as_distinct_problem(run):
    assert run(
        reports.daily_problem_counts,
        status_log=STATUS_LOG + make_status_rows(running="01:00"),
    ) == [
        ("W-1", DAY, "Low PI", 4),
        ("W-1", DAY, "running", 1),
        ("W-1", NEXT_DAY, "Low PI", 1),
        ("W-1", NEXT_DAY, "Pump Wear", 1),
    ]


@pytest.mark.parametrize("options", [{}, {"n_rows": 1200}])
def test_preview_limits_rows_per_well(spark, tmp_path, options):
    limit = options.get("n_rows", 500)
    window_starts = [
        at("00:00") + timedelta(minutes=30 * step) for step in range(limit)
    ]
    log = [
        {"window_start": start, "status": "unknown"}
        for start in reversed(window_starts)
    ]
    log += [
        {"window_start": window_starts[-1], "status": "Low PI"},
        *make_status_rows("SHORT", Shut_in="09:00"),
    ]
    preview = collect_rows(
        reports.status_table_preview(
            spark, write_simple_fleet(tmp_path, status_log=log), **options
        )
    )
    assert len(preview) == 1 + limit
    assert [*preview[:2], preview[-1]] == [
        ("SHORT", 1, at("09:00"), 11, "Shut-in", "Advice 11"),
        ("W-1", 1, at("00:00"), None, "unknown", "Unidentified"),
        ("W-1", limit, window_starts[-1], 1, "Low PI", "Advice 1"),
    ]


def test_day_extract_starts_at_midnight_and_maps_any_listed_status_code(run):
    log = make_status_rows(
        Gas_lock="00:00, 00:00, 2025-03-29 23:59:59, 2025-03-31 00:00"
    ) + [{"window_start": "23:59:59"}, {}]
    extract = run(
        exports.status_day_extract,
        status_log=log,
        status_codes=[{"code": 13, "status": "Gas_lock"}],
    )
    assert extract == [
        *[("W-1", at("00:00"), "Gas_lock", 13)] * 2,
        ("W-1", at("23:59:59"), None, None),
    ]


def test_site_names_are_numbered_by_first_appearance(run):
    readings = [
        *({"site_name": name} for name in (None, "b", "a", "b", "B")),
        {"well": "NAMELESS"},
    ]
    result = run(exports.well_identity_export, pump_readings=readings)
    assert result == [("W-1", "B", 3), ("W-1", "a", 2), ("W-1", "b", 1)]


def test_zoom_returns_whole_windows_and_filters_only_with_both_bounds(run):
    points = (("01:00", 0), ("02:00", 0), ("02:20", 600), ("02:30", 0))
    ranges = (("01:00:01", "02:00"), ("02:30", None), ("02:30", "01:00"))
    result = run(
        *(charts.zoom_slopes, "request_id", "window_start", "amps_slope"),
        pump_readings=[{"reading_time": time, "amps": amps} for time, amps in points],
        zoom_requests=[
            *({"zoom_start": start, "zoom_end": end} for start, end in ranges),
            {"well": "w-1"},
        ],
    )
    assert result == [
        (1, at("02:00"), 0.5),
        (2, at("01:00"), None),
        (2, at("02:00"), 0.5),
        (2, at("02:30"), None),
    ]


def test_zoom_bands_uses_inclusive_bounds_and_accepts_reversed_range(run):
    ranges = (
        ("2025-03-31 00:00", "2025-03-31 01:00"),
        ("23:00", "22:00"),
        ("2025-03-31 00:00:01", "2025-03-31 01:00"),
    )
    requests = [{"zoom_start": start, "zoom_end": end} for start, end in ranges]
    tables = {"status_log": make_status_rows(Low_PI="21:00"), "zoom_requests": requests}
    assert run(charts.zoom_bands, "request_id", "label_time", **tables) == [
        (1, at("22:30")),
        (2, at("22:30")),
    ]


def test_channel_null_profile(run):
    readings = [
        {"amps": 0, "frequency": -1, "vibration": math.inf},
        {"amps": 0, "frequency": math.nan},
    ]
    profile = {
        row[1]: row[2:]
        for row in run(profiles.channel_null_profile, pump_readings=readings)
    }
    assert len(profile) == 8
    expected = [(2, 0, False, False), (2, 1, True, False), (2, 2, True, True)]
    assert [profile[name] for name in ("amps", "frequency", "vibration")] == expected


SHEETS = [
    {"prod_date": "30-MAR-25", "gross": "1,250\xa0", "time_prod": "#DIV/0!", "wc": "-"},
    {"prod_date": "30-Mar-25", "gross": "9", "time_prod": "12-15", "wc": "100 %"},
    {"prod_date": "31-Feb-25", "gross": "9"},
    {"prod_date": "31-Mar-25", "gross": "S/I", "wc": "100.0009"},
    {"prod_date": "1-Apr-25", "gross": "-.5", "wc": "100.0011"},
]
RATES = [
    {"reading_time": time, "virtual_rate": rate}
    for time, rate in [
        ("01:00", 0),
        ("01:01", 1500),
        ("01:01", 1500),
        (None, 7),
        ("2025-03-31 00:00", math.nan),
    ]
]


def test_production_clean(run):
    columns = "line_id", "prod_date", "gross", "time_prod", "wc", "first_of_day"
    assert run(production.production_clean, *columns, daily_production=SHEETS) == [
        (1, DAY, 1250, 0, None, True),
        (2, DAY, 9, None, 100, False),
        (4, NEXT_DAY, None, None, 100.0009, True),
        (5, date(2025, 4, 1), -0.5, None, 100.0011, True),
    ]


def test_watercut_uses_first_row_of_duplicate_date_even_if_null(run):
    readings = [
        {"reading_time": f"2025-{day} 12:10"}
        for day in ("03-30", "03-31", "04-01", "04-02")
    ]
    result = run(
        conditions.watercut_windows, pump_readings=readings, daily_production=SHEETS
    )
    assert [row[2:] for row in result] == [
        (None, False),
        (100.0009, True),
        (100.0011, False),
        (None, False),
    ]


def test_daily_mean_rate(run):
    assert run(production.daily_mean_rate, pump_readings=RATES) == [
        ("W-1", DAY, 3, 1000),
        ("W-1", NEXT_DAY, 0, None),
    ]


def test_observed_vs_virtual_rate(run):
    observations = [
        ("23:59", 900),
        ("23:59", 900),
        ("12:00", math.inf),
        ("2025-03-31 05:00", 800),
        ("2025-04-01 05:00", 1),
    ]
    flow_tests = [
        {"reading_time": time, "observed_rate": rate} for time, rate in observations
    ]
    result = run(
        production.observed_vs_virtual_rate, pump_readings=RATES, rate_logs=flow_tests
    )
    assert result == [
        (1, "W-1", DAY, 900, 1000),
        (2, "W-1", DAY, 900, 1000),
        (4, "W-1", NEXT_DAY, 800, None),
    ]


def test_daily_production_reconciliation(run):
    log = make_status_rows(
        Shut_in="00:00, 00:00, 00:29, 00:30, 23:30", Running="2025-03-31 00:00"
    )
    tables = {"pump_readings": RATES, "daily_production": SHEETS, "status_log": log}
    assert run(production.daily_production_reconciliation, **tables) == [
        ("W-1", DAY, 1250, 0, 1000, -250, 1.5),
        ("W-1", NEXT_DAY, None, None, None, None, 0),
        ("W-1", date(2025, 4, 1), -0.5, None, None, None, None),
    ]


def test_upload_validation(run):
    expected_columns = list(SENSOR_HEADERS)[:10]
    header_without_uwi = ",".join(
        SENSOR_HEADERS[name] for name in expected_columns if name != "uwi"
    )
    lines = 'x,3/30/2025 2:05\n\nx,soon\n"x,3/30/2025 2:05'
    texts = [
        None,
        "\nReading Time",
        "Time\n1",
        "Reading Time\n2025-02-30 01:00:00\n1,2",
        f"{header_without_uwi}\n{lines}",
    ]
    assert [
        row[2:]
        for row in run(
            ingest.upload_validation, uploads=[{"sensor_csv": text} for text in texts]
        )
    ] == [
        ("no_file", expected_columns, 0, 0),
        ("no_header", expected_columns, 0, 0),
        ("no_time_column", expected_columns, 1, 0),
        (
            "no_readings",
            [name for name in expected_columns if name != "reading_time"],
            1,
            0,
        ),
        ("ok", ["uwi"], 2, 1),
    ]


def test_header_names_are_cleaned_without_trimming(run):
    uploads = [
        {"sensor_csv": '\ufeffÉ  X ,,"A,B",É  X \r\nrow'},
        {"sensor_csv": '"A,B"', "prod_csv": "WC"},
    ]
    assert run(
        ingest.header_name_cleanup, uploads=[*uploads, {"sensor_csv": 'WC,"'}]
    ) == [
        ("production", "WC", "wc", 1),
        ("sensor", "A,B", "a,b", 2),
        ("sensor", "É  X ", "é__x_", 1),
    ]


FLOW_TESTS = [
    ("", ""),
    ("3/30/2025 2:05", 10),
    ("never", 99),
    (at("01:00"), "NA"),
    (at("01:00"), " 3e1"),
]
RATE_FILES = [
    {
        "file_name": "A.csv.csv",
        "csv_text": "\n".join(f"{time},,,,,,,,{rate}" for time, rate in FLOW_TESTS),
    },
    {"file_name": "NARROW.csv", "csv_text": ",,,,,,,\n3/30/2025 2:05,,,,,,,5"},
]


def test_rate_file_columns_are_read_by_position(run):
    expected = [
        ("A.csv.csv", 2, "A.csv", at("02:05"), 10),
        ("A.csv.csv", 5, "A.csv", at("01:00"), 30),
    ]
    assert run(ingest.rate_file_ingest, rate_files=RATE_FILES) == expected


def test_rate_file_lookup_uses_first_non_null_site_name(run):
    sites = [
        ("1", None),
        ("1", "A.csv"),
        ("1", "NARROW"),
        ("2", "NARROW"),
        ("3", "a.csv"),
        ("4", None),
    ]
    readings = [{"well": well, "site_name": site} for well, site in sites]
    assert run(
        production.observed_rate_lookup, pump_readings=readings, rate_files=RATE_FILES
    ) == [
        ("1", "A.csv.csv", True, 2, 20, at("02:05")),
        ("2", "NARROW.csv", True, 0, None, None),
        ("3", "a.csv.csv", False, 0, None, None),
    ]
