"""Tests for status rules, three-hour blocks and their reports, using hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, hour, when

from liftwatch.operators import blocks, charts, events, half_hours, rules
from liftwatch.operators.labels import enrich_status_codes, build_published_columns
from liftwatch.plans.reports import event_report_3h
from liftwatch.schema import CHANNELS
from liftwatch.sources.tables import read_table
from tests.building import at, collect_column, collect_rows, series, table, write_tables

STATUS_BY_LETTER = {
    "R": "Running",
    "S": "Shut-in",
    "L": "Low PI",
    "P": "Pump Wear",
    "W": "Increase in Watercut",
}


def make_status_log(spark, *patterns: str):
    """Build a status log with one well per pattern, using the pattern as the well name.

    Each letter is the status of one half-hour window, starting at midnight. A dot skips a window.
    """
    rows = (
        {
            "well": pattern,
            "window_start": at("00:00") + timedelta(minutes=30 * i),
            "status": STATUS_BY_LETTER[letter],
        }
        for pattern in patterns
        for i, letter in enumerate(pattern.replace(" ", ""))
        if letter != "."
    )
    return table(spark, "status_log", rows)


@pytest.mark.parametrize(
    ("rule", "first_blocks"),
    [
        (
            blocks.by_report_rule,
            {
                "LRR": "R",
                "LP.... P": "P",
                "SW": "W",
                "RS": "S",
                "PL": "P",
                "WS.... S": "S",
            },
        ),
        (blocks.by_plain_rule, {"LRR": "R", "LP.... P": "L", "SW": "S"}),
        (
            blocks.by_majority_rule,
            {
                "SSSSSS": "S",
                "SSSSLL": "S",
                "SSSRRR": "R",
                "SSSLPR": "L",
                "RRRLPP": "P",
                "RRL": "R",
                "LP.... P": "P",
            },
        ),
    ],
)
def test_dominant_status(spark, rule, first_blocks):
    result = rule(make_status_log(spark, *first_blocks)).filter(
        hour("group_start") == 0
    )
    expected = {
        pattern: STATUS_BY_LETTER[letter] for pattern, letter in first_blocks.items()
    }
    assert dict(collect_rows(result, "well", "dominant_status")) == expected


def test_episodes_cross_midnight_and_end_at_a_gap(spark):
    log = make_status_log(
        spark, "L..... L..... ...... L..... S..... R..... S..... S..... S....."
    )
    episodes = events.sessionise_events(blocks.by_report_rule(log))
    assert collect_rows(
        episodes, "episode_start", "episode_end", "status", "n_blocks"
    ) == [
        (at("00:00"), at("06:00"), "Low PI", 2),
        (at("09:00"), at("12:00"), "Low PI", 1),
        (at("12:00"), at("15:00"), "Shut-in", 1),
        (at("18:00"), at("2025-03-31 03:00"), "Shut-in", 3),
    ]


def test_recommendations_list_most_frequent_problem_first(spark):
    recommendations = dict(
        collect_rows(
            events.summarise_recommendations(
                blocks.by_report_rule(
                    make_status_log(spark, "L..... S..... S", "P", "R")
                )
            )
        )
    )
    assert [
        line.split(":")[0]
        for line in recommendations.pop("L..... S..... S").split("\n")
    ] == [
        "Recommendations",
        "- Shut-in",
        "- Low PI",
    ]
    assert recommendations == {"P": ""}


def test_band_touching_zoom_boundary_is_included(spark):
    ranges = [
        ("2025-03-31 00:00", "2025-03-31 01:00"),
        ("2025-03-31 00:00:01", "2025-03-31 01:00"),
        ("20:00", "21:00"),
    ]
    requests = table(
        spark,
        "zoom_requests",
        ({"zoom_start": start, "zoom_end": end} for start, end in ranges),
    )
    bands = blocks.by_plain_rule(
        table(spark, "status_log", [{"window_start": "22:00", "status": "Low PI"}])
    )
    slopes = half_hours.window_slopes(
        series(spark, "amps", ("21:00:00", 2.0), ("21:00:01", 1.0))
    )
    assert collect_rows(
        charts.get_bands_in_view(requests, slopes, bands), "request_id", "label_height"
    ) == [(1, 0.0), (3, -1.0)]


def test_rule_sets_differ_on_flatlined_and_missing_sensors(spark):
    baseline = {
        **dict.fromkeys(CHANNELS, 5.0),
        "amps": 0.0,
        "frequency": 0.0,
        "virtual_rate": 0.0,
    }
    readings_by_well = {
        "running": ({**baseline, "amps": 1.0}, baseline),
        "all zero": [dict.fromkeys(CHANNELS, 0.0)] * 2,
        "cooling": (baseline, {**baseline, "motor_temp": 4.0}),
        "intake rising": (baseline, {**baseline, "intake_psi": 6.0}),
        "frozen": (baseline, baseline),
        "silent": ({}, {}),
        "pure water": (baseline, baseline),
    }
    rows = (
        {"well": well, "reading_time": time, **values}
        for well, readings in readings_by_well.items()
        for time, values in zip(("00:00", "00:10"), readings)
    )
    aggregates = (
        *half_hours.channel_means(),
        *half_hours.slopes(),
        half_hours.count_varying_channels(),
    )
    summary = half_hours.summarise(table(spark, "pump_readings", rows), *aggregates)
    features_df = summary.withColumn("wc", when(col("well") == "pure water", 100.0))
    codes = features_df.select(
        "well",
        rules.shut_in_override().alias("main"),
        rules.full_rules_override().alias("full"),
    )
    assert {
        well: (main_code, full_code)
        for well, main_code, full_code in collect_rows(codes)
    } == {
        "running": (None, None),
        "all zero": (11, 11),
        "cooling": (11, 11),
        "intake rising": (None, 11),
        "frozen": (None, 10),
        "silent": (11, None),
        "pure water": (None, 12),
    }


def test_suppressed_status_keeps_its_recommendation(spark, odd_fleet):
    predictions = spark.createDataFrame([(2,), (10,), (99,)], "prediction int")
    enriched_df = enrich_status_codes(
        predictions, read_table(spark, odd_fleet, "status_codes")
    )
    assert collect_column(enriched_df, "status", "prediction") == [
        "Pump Wear",
        "Electrical Downhole Problem",
        "Unidentified",
    ]
    assert collect_rows(
        enriched_df.select(*build_published_columns(col("prediction")))
    ) == [
        (0, "Running", 'Look at "Pump Wear",\nthen report. ', ""),
        (0, "Running", "Unidentified", ""),
        (0, "Running", "Unidentified", ""),
    ]


def test_missing_empty_or_invalid_status_table_returns_empty_report(spark, tmp_path):
    write_tables(tmp_path / "empty", status_log=[])
    (tmp_path / "no_files" / "status_log.parquet").mkdir(parents=True)
    for column in ("status", "window_start"):
        make_status_log(spark, "L").drop(column).write.parquet(
            f"{tmp_path}/no_{column}/status_log.parquet"
        )
    for dir_name in ("absent", "empty", "no_files", "no_status", "no_window_start"):
        report = event_report_3h(spark, str(tmp_path / dir_name))
        assert (len(report.columns), report.count()) == (6, 0)
