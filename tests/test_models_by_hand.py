"""Test the model-based jobs on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pytest import approx

from liftwatch.plans import charts, conditions, estimates, model_runs, patterns, stages
from liftwatch.schema import TREND_CHANNELS
from liftwatch.sources.files import load_table
from tests.building import at, get_file_mtimes, collect_rows
from tests.plain_fleet import (
    complete,
    make_sensor_csv,
    make_status_rows,
    write_simple_fleet,
)

DAY = date(2025, 3, 30)
NEXT_DAY = date(2025, 3, 31)
# BLIND reports neither pressure nor rate; its missing amps value is imputed with its mean of 35. GAUGED reports each once.
READINGS = [
    {"well": "BLIND", "reading_time": "01:00", "amps": 0},
    {"well": "BLIND", "reading_time": "01:10", "amps": math.nan, "frequency": 50},
    {"well": "BLIND", "amps": 70},
    {
        "well": "GAUGED",
        "reading_time": "01:00",
        "amps": 10,
        "discharge_psi": 1300,
        "virtual_rate": 100,
    },
    {"well": "GAUGED", "reading_time": "01:10", "amps": 50},
]


def half_hour(start: str, amps_slope: float, **overrides) -> list[dict]:
    """Return two complete readings, 10 seconds apart, whose amps change by ``amps_slope`` per second."""
    return [
        complete(start, 50, **overrides),
        complete(f"{start}:10", 50 + 10 * amps_slope, **overrides),
    ]


def make_shut_in_readings(start: str) -> list[dict]:
    return [
        complete(f"{start}:0{second}", 0, frequency=0, motor_temp=second)
        for second in range(2)
    ]


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: collect_rows(
        load_table(spark, f"{tmp_path}/out/{name}"), *columns
    )


def test_rate_backfill(run):
    backfilled = [
        row[2:] for row in run(estimates.rate_backfill, pump_readings=READINGS)
    ]
    assert backfilled == [
        (0, True),
        (1500, True),
        (1500, True),
        (100, False),
        (None, False),
    ]


def test_rate_is_predicted_from_estimated_pressure(run):
    rate_examples = [
        {
            "amps": 0,
            "frequency": 0,
            "intake_psi": 0,
            "discharge_psi": psi,
            "rate": psi / 10,
        }
        for psi in (0, 1000, 2000)
    ]
    predictions = run(
        estimates.rate_from_estimated_pressure,
        pump_readings=READINGS,
        rate_examples=rate_examples * 5,
    )
    assert [row[2:] for row in predictions] == [
        (True, 1000, 100),
        *[(True, 2000, 200)] * 2,
        *[(False, 1300, 100)] * 2,
    ]


def test_estimate_error_by_well(run):
    """The pressure errors are -300 and 100."""
    readings = [*READINGS, {"well": "GAUGED", "amps": 50, "discharge_psi": 1900}]
    assert run(estimates.estimate_error_by_well, pump_readings=readings) == [
        ("GAUGED", "discharge_pressure", 2, -100, 200, approx(50_000**0.5)),
        ("GAUGED", "virtual_rate", 1, 400, 400, 400),
    ]


def test_estimate_chart_series(run):
    assert [
        (row[0], *row[3:])
        for row in run(charts.estimate_chart_series, pump_readings=READINGS)
    ] == [
        (1, None, 1000, None, 500),
        (2, None, 2000, None, 1500),
        (4, 1300, 1000, 100, 500),
        (5, None, 2000, None, 1500),
    ]


def test_slope_model_run_returns_slope_for_every_reading(run):
    """The rate jumps by 1000 in 15 minutes, and each value is the mean of two point slopes."""
    points = [
        ("01:00", 10),
        ("01:15", None),
        ("01:30", 50),
        ("01:45", 50),
        ("02:00", 50),
        (None, 10),
    ]
    slopes = run(
        model_runs.slope_model_run,
        pump_readings=[{"reading_time": t, "amps": amps} for t, amps in points],
    )
    assert [row[-1] for row in slopes] == approx([0, 0, 100 / 3, 100 / 3, 0, 0])


def test_job_fails_when_features_would_overflow_distance(run):
    with pytest.raises(Exception, match="beyond 1e"):
        run(estimates.rate_backfill, pump_readings=[{"amps": 1e200}])


def test_pressure_backfill_job_result_and_output_files(spark, tmp_path, written):
    data_dir = write_simple_fleet(
        tmp_path,
        pump_readings=[{**reading, "site_name": "Site"} for reading in READINGS],
    )
    backfilled = collect_rows(
        stages.pressure_backfill_job(spark, data_dir, output_dir=f"{tmp_path}/out")
    )
    assert [row[3:] for row in backfilled] == [
        (1000, True),
        (2000, True),
        (2000, True),
        (1300, False),
        (None, False),
    ]
    means = written(
        "block_means.parquet", "well", "group_start", "amps", "discharge_psi"
    )
    assert means == [("BLIND", at("00:00"), 0, 1500), ("GAUGED", at("00:00"), 30, 1300)]
    assert written("site_names.csv") == [
        ("BLIND", "Site", "1", "BLIND"),
        ("GAUGED", "Site", "1", "GAUGED"),
    ]


def test_virtual_rate_job_result_and_comparison_table(spark, tmp_path, written):
    readings = [
        complete("01:00", 50, virtual_rate=7),
        complete("01:01", 0, frequency=0),
        complete("01:02", 0),
    ]
    readings += [
        complete("01:03", 50, uwi=None),
        complete("01:04", math.inf),
        complete(None, 50),
    ]
    readings += [complete("01:00", 50, well="NOT ASKED")]
    data_dir = write_simple_fleet(
        tmp_path,
        pump_readings=readings,
        rate_logs=[{"reading_time": "09:00", "observed_rate": 700}],
    )
    rates_df = stages.virtual_rate_job(
        spark, data_dir, wells=["W-1"], output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(rates_df, "reading_id", "virtual_rate") == [
        (1, 1500),
        (2, 0),
        (3, 500),
    ]
    assert written("comparison.parquet") == [(1, "W-1", DAY, 700, 2000 / 3, "W-1")]


def test_analysis_chain_reruns_only_stages_with_changed_input(spark, tmp_path, written):
    def run_chain(**options):
        return collect_rows(
            stages.staged_analysis_chain(
                spark, data_dir, output_dir=f"{tmp_path}/out", **options
            )
        )

    def get_stage_mtimes() -> list[dict]:
        return [
            get_file_mtimes(tmp_path, f"out/{stage}/*/*/part-*")
            for stage in ("pressure", "rate", "slopes", "rules")
        ]

    readings = [
        *half_hour("01:00", 1),
        *half_hour("01:30", 0),
        *make_shut_in_readings("03:00"),
        *half_hour("2025-03-31 01:00", 0),
    ]
    data_dir = write_simple_fleet(tmp_path, pump_readings=readings)
    assert [row[2:] for row in run_chain()] == [
        (2, "Low PI"),
        (1, "Shut-in"),
        (1, "Running"),
    ]
    assert written(f"rules/statuses_{DAY}.csv", "prediction") == [
        ("0",),
        ("1",),
        ("11",),
    ]
    shares = written(
        "rules/shares.parquet", "dominant_status", "percent_all", "percent_non_running"
    )
    assert shares == [
        ("Low PI", 100 / 3, 50),
        ("Running", 100 / 3, None),
        ("Shut-in", 100 / 3, 50),
    ]
    assert written("slopes/grid.parquet", "window_start", "amps")[1:3] == [
        (at("01:30"), 50),
        (at("02:00"), None),
    ]

    mtimes_before = get_stage_mtimes()
    run_chain(day=NEXT_DAY)
    assert [old == new for old, new in zip(mtimes_before, get_stage_mtimes())] == [
        True,
        True,
        True,
        False,
    ]
    assert written(f"rules/statuses_{NEXT_DAY}.csv", "status") == [("Running",)]

    write_simple_fleet(tmp_path, pump_readings=half_hour("01:00", -1))
    assert [row[2:] for row in run_chain(day=NEXT_DAY)] == [(1, "Pump Wear")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stages.staged_analysis_chain(
            spark, f"{tmp_path}/nowhere", output_dir=f"{tmp_path}/out"
        )


TREND_READINGS = [
    *half_hour("00:00", 0),
    *half_hour("03:00", 1),
    *half_hour("06:00", 3),
    *half_hour("09:00", -1),
]
TREND_LOG = make_status_rows(
    Running="00:00, 03:10", Low_PI="00:00, 03:00, 03:00, 06:00, 09:00"
)


def test_classifier_confusion(run):
    confusion = run(
        conditions.classifier_confusion,
        pump_readings=TREND_READINGS,
        status_log=TREND_LOG,
    )
    assert confusion == [
        ("Low PI", 0, 1, 0.25),
        ("Low PI", 1, 2, 0.5),
        ("Low PI", 2, 1, 0.25),
        ("Running", 0, 1, 1),
    ]


def test_status_slope_signatures(run):
    signatures = run(
        patterns.status_slope_signatures,
        pump_readings=TREND_READINGS,
        status_log=TREND_LOG,
    )
    assert len(signatures) == 2 * 6
    amps_signatures = [row for row in signatures if row[1] == "amps"]
    assert amps_signatures == [
        ("Low PI", "amps", 4, 2, 1, approx(0.5)),
        ("Running", "amps", 1, 0, 0, 0),
    ]


def test_slope_pattern_clusters(run):
    """The training slopes have variance 10/14. A slope of 3 is clipped to a z-score of 3; no clustered slope is negative."""
    stddev = (10 / 14) ** 0.5
    readings = [{**reading, "virtual_rate": 1} for reading in TREND_READINGS[:6]]
    clusters = run(
        patterns.slope_pattern_clusters, pump_readings=[*readings, *TREND_READINGS[6:]]
    )
    expected = [(0, 1, 0), (1, 2, (1 / stddev + 3) / 2), (2, 0, -1 / stddev)]
    assert clusters == [
        approx((*cluster, *[0] * (len(TREND_CHANNELS) - 1))) for cluster in expected
    ]


UPLOADS = [
    {
        "uploaded_at": "09:00",
        "sensor_csv": make_sensor_csv(
            *half_hour("23:00", 1), *half_hour("2025-03-31 04:00", 0)
        ),
    },
    {
        "uploaded_at": "08:00",
        "sensor_csv": make_sensor_csv(*make_shut_in_readings("12:00")),
        "prod_csv": "Date,WC\n31-Mar-25,100%",
    },
    {"uploaded_at": "10:00", "prod_csv": "Date,WC\n30-Mar-25,100"},
    {
        "well": "UNTIMED",
        "uploaded_at": "09:00",
        "sensor_csv": "Reading Time\nnever",
        "prod_csv": "Day,WC",
    },
]
LATE = "2025-03-30 23:00:00"
EARLY = "2025-03-31 04:00:00"
BAND = ("2025-03-30 21:00:00", "2025-03-31 00:00:00", "Low PI")


def test_upload_failure_rules_use_per_well_production_sheet(spark, tmp_path, written):
    data_dir = write_simple_fleet(tmp_path, uploads=UPLOADS)
    assert collect_rows(
        stages.upload_failure_rules(spark, data_dir, output_dir=f"{tmp_path}/out")
    ) == [
        ("W-1", at(LATE), 1, 2, None, 1, "Low PI"),
        ("W-1", at(EARLY), 1, 2, 100, 12, "100% Watercut"),
    ]
    assert written("unusable.csv", "well", "file_kind") == [
        ("UNTIMED", "production"),
        ("UNTIMED", "sensor"),
    ]

    (tmp_path / "mended.txt").write_text(
        make_sensor_csv(
            *make_shut_in_readings("12:00"), *make_shut_in_readings("2025-03-31 12:00")
        )
    )
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "UNTIMED.csv").write_text(
        "WC,Date\n-,30-Mar-25\n100,30-Mar-25\n100,31-Mar-25"
    )
    file_options = {
        "sensor_path": f"{tmp_path}/mended.txt",
        "production_path": f"{tmp_path}/sheets",
        "wells": ["UNTIMED"],
    }
    rerun_df = stages.upload_failure_rules(
        spark, data_dir, output_dir=f"{tmp_path}/out", **file_options
    )
    assert [row[2:6] for row in collect_rows(rerun_df)] == [
        (None, None, None, 11),
        (None, None, 100, 12),
    ]
    assert written("unusable.csv") == []
    assert written("blocks.csv", "well", "dominant_status") == written(
        "statuses.csv", "well", "status"
    )
    assert written("statuses.csv", "well") == [
        ("UNTIMED",),
        ("UNTIMED",),
        ("W-1",),
        ("W-1",),
    ]
