"""Tests for properties of physical plans and intermediate storage that matter on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from liftwatch.cli import discover_jobs, build_parser
from liftwatch.operators.labels import of_day
from liftwatch.plans import charts
from liftwatch.plans.exports import REPORT_DAY
from liftwatch.settings import SEGMENT_ROWS
from liftwatch.sources.job_input import load_input
from liftwatch.sources.storage import (
    exists,
    materialise,
    releases_work_tables,
    get_shared_folder,
    write_concurrently,
)
from liftwatch.sources.tables import read_table
from tests.building import at, collect_rows, write_tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_plan(spark, data_dir: str, job: str) -> str:
    return get_physical_plan(discover_jobs()[job](spark, data_dir))


def get_executed_plan_nodes(spark, data_dir: str, job: str) -> list[tuple[str, str]]:
    """Run the job and return the name and description of each plan node in every query it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    discover_jobs()[job](spark, data_dir).write.format("noop").mode("overwrite").save()
    graphs = [
        status_store.planGraph(execution_id).allNodes()
        for execution_id in range(start_id + 1, run_marker_query())
    ]
    return [
        (nodes.apply(i).name(), nodes.apply(i).desc())
        for nodes in graphs
        for i in range(nodes.size())
    ]


@pytest.mark.parametrize(
    "job",
    [
        "pressure_model_run",
        "rate_model_run",
        "failure_model_run",
        "slope_model_run",
        "rolling_features",
    ],
)
def test_readings_are_scanned_three_times_when_well_is_segmented(
    spark, configure, odd_fleet, job
):
    configure(SEGMENT_ROWS, 40)
    scans = [
        description
        for name, description in get_executed_plan_nodes(spark, odd_fleet, job)
        if name.startswith("Scan parquet")
    ]
    assert sum("pump_readings.parquet" in description for description in scans) == 3


def test_smoothing_adds_only_one_shuffle(spark, small_fleet):
    plan = get_job_plan(spark, small_fleet, "rate_smoothed_slope")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "inline" not in plan


def test_zoom_jobs_filter_to_requested_wells_and_days_before_aggregating(
    spark, tmp_path, monkeypatch
):
    times = [
        f"2025-03-{day} 12:{minute}" for day in (10, 20, 30) for minute in ("00", "20")
    ]
    well_times = [
        (well, time) for well in ("ASKED", "OTHER", "WHOLE") for time in times
    ]
    data_dir = write_tables(
        tmp_path,
        pump_readings=[
            {"well": well, "reading_time": time} for well, time in well_times
        ],
        status_log=[{"well": well, "window_start": time} for well, time in well_times],
        zoom_requests=[
            {"well": "ASKED", "zoom_start": times[0], "zoom_end": times[0]},
            {"well": "ASKED", "zoom_start": times[4], "zoom_end": "9999-12-31 23:59"},
            {"well": "OTHER", "zoom_start": times[4], "zoom_end": times[0]},
            {"well": "WHOLE", "zoom_end": times[0]},
        ],
    )
    aggregation_inputs = []

    def spy_on_aggregation(function_name: str, time_col: str) -> None:
        def spy(df, aggregate=getattr(charts, function_name)):
            assert re.search(
                rf"PushedFilters: .*GreaterThanOrEqual\({time_col}.*In\(well",
                get_physical_plan(df),
            )
            aggregation_inputs.append(collect_rows(df, "well", time_col))
            return aggregate(df)

        monkeypatch.setattr(charts, function_name, spy)

    spy_on_aggregation("window_slopes", "reading_time")
    spy_on_aggregation("by_plain_rule", "window_start")
    charts.zoom_slopes(spark, data_dir)
    charts.zoom_bands(spark, data_dir)
    expected = [
        *(("ASKED", at(time)) for time in times[:2] + times[4:]),
        *(("WHOLE", at(time)) for time in times),
    ]
    assert aggregation_inputs == [expected] * 3


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("window_slopes_30m", 1),
        ("shut_in_windows", 1),
        ("forward_fill", 1),
        ("daily_event_summary", 2),
    ],
)
def test_number_of_shuffles(spark, odd_fleet, job, shuffles):
    plan = get_job_plan(spark, odd_fleet, job)
    assert plan.count("Exchange ") == shuffles
    assert "Python" not in plan


def test_readings_are_scored_without_shuffle(spark, odd_fleet):
    plan = get_job_plan(spark, odd_fleet, "rate_backfill")
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize("job", ["rate_backfill", "similar_windows"])
def test_knn_udf_is_evaluated_once(spark, odd_fleet, job):
    assert get_job_plan(spark, odd_fleet, job).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", ["zoom_slopes", "zoom_bands"])
def test_zoom_requests_are_joined_by_day(spark, odd_fleet, job):
    plan = get_job_plan(spark, odd_fleet, job)
    assert re.search(r"Join \[well#\d+, chart_date#\d+, _lane", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_fleet):
    expected_read_schema = (
        "ReadSchema: struct<well:string,reading_time:timestamp_ntz,virtual_rate:double>"
    )
    assert expected_read_schema in get_job_plan(spark, odd_fleet, "daily_mean_rate")
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(
        of_day(read_table(spark, odd_fleet, "status_log"), REPORT_DAY)
    )
    assert "In(well" in get_physical_plan(
        load_input(spark, odd_fleet, wells=["A", "B"]).readings
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file for file in materialise(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_unreferenced_work_tables(spark):
    files = {}

    def create_work_table(name: str):
        df = materialise(spark.range(3))
        files[name] = df.inputFiles()[0]
        return df

    @releases_work_tables
    def run_step(input_df):
        write_concurrently(spark, lambda: create_work_table("spent"))
        return create_work_table("handed on").union(input_df)

    def get_remaining_tables() -> set[str]:
        return {name for name, file in files.items() if exists(spark, file)}

    @releases_work_tables
    def run_job(input_df):
        assert (run_step(input_df).count(), get_remaining_tables()) == (
            6,
            {"given", "handed on"},
        )
        return create_work_table("result")

    assert (run_job(create_work_table("given")).count(), get_remaining_tables()) == (
        3,
        {"given", "result"},
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_job_parameters_become_typed_cli_options():
    def parse_command(command: str) -> dict:
        return vars(
            build_parser().parse_args([*command.split(), "--data-dir", "tables"])
        )

    assert parse_command("status_day_extract --day 2025-03-30")["day"] == REPORT_DAY
    assert parse_command("neighbour_count_search --counts 1 7")["counts"] == [1, 7]
    assert parse_command("sensor_file_ingest --strict")["strict"] is True
    assert "n_readings" not in parse_command("rolling_slope")
