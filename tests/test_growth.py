"""Scalability tests for broadcasts, shuffle volume and rows per task, which determine whether jobs handle a large fleet."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liftwatch.models.finder import NeighbourFinder, KnnQuery
from liftwatch.operators.pyramid import Pyramid
from liftwatch.plans import conditions, model_runs, patterns, trends
from liftwatch.schema import CHANNELS
from liftwatch.settings import BROADCAST_BYTES, SEGMENT_ROWS, TASK_ROWS
from liftwatch.sources.well_tables import read_per_well, write_per_well
from tests.building import at, collect_rows, table
from tests.comparing import assert_same_rows
from tests.measuring import measure_shuffle
from tests.plain_fleet import complete, make_status_rows, write_simple_fleet


def get_label_join_plan(spark, directory, job) -> str:
    readings = [complete("01:00", 10), complete("01:10", 20)]
    df = job(
        spark,
        write_simple_fleet(
            directory,
            pump_readings=readings,
            status_log=make_status_rows(Running="01:00"),
        ),
    )
    assert df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(
        line
        for line in plan.splitlines()
        if "Join [well" in line and "window_start" in line
    )


def test_classifier_confusion_does_not_broadcast_labels(spark, tmp_path):
    assert "SortMergeJoin" in get_label_join_plan(
        spark, tmp_path, conditions.classifier_confusion
    )


def test_slope_signatures_do_not_broadcast_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        patterns, "exact_median", lambda slopes_df, *keys, **kwargs: slopes_df
    )
    assert "SortMergeJoin" in get_label_join_plan(
        spark, tmp_path, patterns.status_slope_signatures
    )


def make_chart_points(spark, n_wells: int, n_points: int):
    time_expr = (
        f"TIMESTAMP_NTZ '2025-03-30' + INTERVAL 30 MINUTES * (id div {n_wells}) AS time"
    )
    return spark.range(n_points).selectExpr(
        f"'W-' || id % {n_wells} well", "'rate' series", time_expr, "double(id) value"
    )


def test_pyramid_build_shuffles_points_once_and_query_shuffles_only_requested_pages(
    spark, configure, tmp_path
):
    assert (
        measure_shuffle(
            spark,
            lambda: Pyramid.build(make_chart_points(spark, 2, 4000), str(tmp_path)),
        ).shuffled_rows
        < 5000
    )

    configure(BROADCAST_BYTES, 0)
    requests_df = table(
        spark, "zoom_requests", [{"zoom_start": "00:00", "zoom_end": "00:45"}]
    )
    envelopes_df = Pyramid(spark, str(tmp_path)).envelopes(requests_df, 200)
    assert measure_shuffle(spark, envelopes_df.collect).shuffled_rows < 100
    assert collect_rows(envelopes_df, "n_points", "min_value", "max_value") == [
        (1, 1, 1),
        (1, 3, 3),
    ]


def test_coarse_pyramid_levels_limit_rows_per_task_for_many_wells(
    spark, configure, tmp_path
):
    configure(TASK_ROWS, 1000)
    Pyramid.build(make_chart_points(spark, 100, 100), str(tmp_path))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/revision=0/level=20/*.parquet")
    ]
    assert sum(row_counts) == 100 and max(row_counts) < 50


def make_regular_readings(
    n_readings: int, n_wells: int = 1, interval_minutes: int = 10, first: int = 0
) -> list[dict]:
    rng = random.Random(first)
    return [
        {
            "well": f"W-{i % n_wells}",
            "reading_time": at("00:00")
            + timedelta(minutes=interval_minutes * (i // n_wells)),
            **{
                channel: rng.uniform(1, 60)
                for channel in CHANNELS
                if rng.random() < 0.9
            },
        }
        for i in range(first, first + n_readings)
    ]


def assert_same_in_bounded_tasks(spark, configure, job, data_dir: str) -> None:
    expected = job(spark, data_dir).toArrow()
    outputs = []
    configure(TASK_ROWS, 400)
    configure(SEGMENT_ROWS, 100)
    assert (
        measure_shuffle(
            spark, lambda: outputs.append(job(spark, data_dir).toArrow())
        ).most_rows_of_a_task
        < 1000
    )
    assert_same_rows(outputs[0], expected)


def test_slope_model_fill_limits_rows_per_task(spark, configure, tmp_path):
    data_dir = write_simple_fleet(
        tmp_path,
        pump_readings=make_regular_readings(1500, 50)
        + make_regular_readings(1200, first=100),
    )
    assert_same_in_bounded_tasks(spark, configure, model_runs.slope_model_run, data_dir)


def test_rate_smoothing_limits_rows_per_task(spark, configure, tmp_path):
    data_dir = write_simple_fleet(
        tmp_path, pump_readings=make_regular_readings(3000, 50)
    )
    assert_same_in_bounded_tasks(spark, configure, trends.rate_smoothed_slope, data_dir)


def test_neighbour_finder_applies_inclusive_distance_bound():
    finder = NeighbourFinder(
        pa.table({"id": [1, 2, 3], "x": [1.0, 2.0, 3.0]}),
        KnnQuery(("x",), 3, order=("id",)),
    )
    neighbours = finder.neighbours(pa.table({"x": [0.0, 9.0]}), ["id"], reach=4.0)
    assert neighbours.to_pylist() == [[{"id": 1}, {"id": 2}], []]


def test_partition_discovery_limits_task_count_for_many_wells(spark, tmp_path):
    df = spark.range(200).selectExpr("'W-' || id AS well", "id")
    write_per_well(df, path := f"{tmp_path}/ids.parquet", ["id"])
    untuned_session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    untuned_session.conf.unset(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    stored_df = read_per_well(untuned_session, path, df.schema)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    [listing_stage_id] = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert (
        tracker.getStageInfo(listing_stage_id).numTasks
        <= spark.sparkContext.defaultParallelism
    )
    assert len(stored_df.inputFiles()) == 200
