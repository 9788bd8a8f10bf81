"""Tests for late-arriving data and crash recovery in live tables."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from liftwatch.models.neighbours import build_failure_model, build_rate_model
from liftwatch.schema import TABLE_SCHEMAS
from liftwatch.sources.batch_table import FAN_IN, BatchTable
from liftwatch.sources.files import load_table
from liftwatch.sources.tables import read_table
from liftwatch.sources.upload_store import UploadStore
from liftwatch.streaming import jobs, jobs_sql, readings
from liftwatch.streaming.replay import N_LOADS
from liftwatch.streaming.sealing import late_readings, live_sealed_half_hours
from liftwatch.streaming.statuses import live_report
from liftwatch.streaming.uploads import live_upload_tables
from tests.building import at, collect_rows, table, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.feeding import StreamFeeder
from tests.plain_fleet import write_simple_fleet


def test_batch_table_upserts_and_ignores_uncommitted_batches(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    batch_table = BatchTable(spark, str(tmp_path), make_df().schema, ["key"])
    assert collect_rows(batch_table.read()) == []
    batch_table.write(9, make_df(("a", 1), ("b", 1)))
    batch_table.write(10, make_df(("a", 2)))
    make_df(("a", 99)).write.parquet(f"{tmp_path}/batch-11")
    assert collect_rows(batch_table.read()) == [("a", 2), ("b", 1)]

    assert collect_rows(batch_table.read(before=10)) == [("a", 1), ("b", 1)]
    batch_table.compact()
    batch_table.write(11, make_df(("b", 3)))
    assert collect_rows(batch_table.read()) == [("a", 2), ("b", 3)]
    assert {file.split("/")[-2] for file in batch_table.read().inputFiles()} == {
        "snapshot-10",
        "batch-11",
    }
    with pytest.raises(ValueError, match="older"):
        batch_table.write(8, make_df())


def test_auto_compaction_limits_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("liftwatch.sources.batch_table.FAN_IN", 3)
    schema = spark.sql("SELECT 0 AS key, 0 AS value").schema

    def write_batches(name: str, **options) -> list[tuple]:
        batch_table = BatchTable(spark, f"{tmp_path}/{name}", schema, **options)
        for batch_id in [*range(10), 9, *range(10, 20)]:
            batch_table.write(
                batch_id,
                spark.sql(f"SELECT {batch_id % 7} AS key, {batch_id} AS value"),
            )
            assert len(batch_table.batches()) <= 6
            assert len(list(tmp_path.glob(f"{name}/*-*"))) <= 11
        return collect_rows(batch_table.read(), "value")

    with ThreadPoolExecutor() as pool:
        write_modes = {
            "appended": {},
            "upserted": {"keys": ["key"]},
            "replaced": {"replaces_all": True},
        }
        futures = [
            pool.submit(write_batches, name, **options)
            for name, options in write_modes.items()
        ]
    assert [future.result() for future in futures] == [
        [(n,) for n in range(start, 20)] for start in (0, 13, 19)
    ]


def test_compaction_supersedes_but_retains_directories_from_previous_runs(
    spark, tmp_path
):
    for batch_id in range(FAN_IN + 1):
        batch_table = BatchTable(spark, str(tmp_path), spark.range(0).schema)
        batch_table.write(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    assert batch_table.batches() == [FAN_IN - 1, FAN_IN]
    batch_table.compact()
    assert batch_table.read().count() == FAN_IN + 1
    assert {batch_dir.name for batch_dir in tmp_path.glob("batch-*")} == {
        f"batch-{batch_id}" for batch_id in range(FAN_IN)
    }


def test_live_slopes_update_on_late_data_and_support_compaction(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", readings.live_slopes)
    live_table = readings.live_slopes(feeder.stream, feeder.folder)
    query = live_table.start("100 milliseconds")
    try:
        for time, amps, expected_slope in (("02:00:02", 5, None), ("02:00:00", 1, 2)):
            feeder.deliver({"reading_time": time, "amps": amps})
            query.processAllAvailable()
            assert collect_rows(live_table.read(), "amps_slope") == [(expected_slope,)]
    finally:
        query.stop()
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    live_table.compact()
    assert collect_rows(live_table.read(), "amps_slope") == [(2,)]


def test_late_reading_retracts_shut_in_alert(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, "pump_readings", readings.live_shut_in_alerts
    )
    alerts_df = feeder.send_with_a_crash({"reading_time": "02:10", "amps": 0})
    assert collect_rows(alerts_df) == [("W-1", at("02:00"), "all_zero", 1)]
    assert collect_rows(feeder.send({"reading_time": "02:05", "amps": 40})) == []


def test_classification_is_updated_after_crash_recovery(spark, tmp_path):
    data_dir = write_simple_fleet(tmp_path / "in")
    codes_df = read_table(spark, data_dir, "status_codes")
    job = partial(
        readings.live_statuses,
        failure=build_failure_model(spark, data_dir),
        codes=codes_df,
    )
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", job)
    assert collect_rows(feeder.send({"reading_time": "02:00:10", "amps": 50})) == [
        ("W-1", at("02:00"), 0, "Running")
    ]
    updated_df = feeder.send_with_a_crash({"reading_time": "02:00:00", "amps": 40})
    assert collect_rows(updated_df) == [("W-1", at("02:00"), 1, "Low PI")]


def test_latest_values_ignore_older_and_missing_values(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", readings.live_latest_values)
    feeder.send({"reading_time": "02:10", "amps": 1})
    latest_df = feeder.send(
        {"reading_time": "02:00", "amps": 2},
        {"reading_time": "03:00", "amps": float("inf")},
    )
    assert collect_rows(latest_df, "channel", "latest_value") == [("amps", 1)]


def test_rate_estimates_are_appended_exactly_once(spark, odd_fleet, tmp_path):
    job = partial(readings.live_rate_estimates, rate=build_rate_model(spark, odd_fleet))
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", job)
    feeder.send({"reading_id": 1, "amps": 0, "frequency": 0})
    assert collect_rows(
        feeder.send_with_a_crash({"reading_id": 2}), "reading_id", "rate_estimate"
    ) == [(1, 0), (2, None)]


@pytest.mark.parametrize("after_writing", ["state", "table"])
def test_window_is_finalised_by_per_well_watermark_and_never_updated(
    spark, tmp_path, after_writing
):
    feeder = StreamFeeder(spark, tmp_path, "pump_readings", live_sealed_half_hours)
    times = ["02:00", "02:39:59", "23:00", "02:20", "02:40", "02:25", "02:26"]
    rows = [
        {"reading_id": i, "reading_time": time, "amps": i}
        for i, time in enumerate(times)
    ]
    rows[2]["well"] = "W-2"
    expected = [("W-1", at("02:00"), 2, 1.5)]
    columns = "well", "window_start", "n_readings", "amps"
    assert collect_rows(feeder.send(*rows[:3])) == []
    assert (
        collect_rows(
            feeder.send_with_a_crash(*rows[3:6], after_writing=after_writing), *columns
        )
        == expected
    )
    assert collect_rows(feeder.send(rows[6]), *columns) == expected
    assert collect_rows(
        late_readings(feeder.stream, feeder.folder).read(), "reading_id"
    ) == [(5,), (6,)]


def test_new_status_can_update_another_block_on_same_day(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "status_log", live_report)
    tied_df = feeder.send(
        {"window_start": "00:00", "status": "Running"},
        {"window_start": "00:30", "status": "Low PI"},
    )
    assert collect_rows(tied_df, "dominant_status") == [("Running",)]
    report_df = feeder.send_with_a_crash(
        {"window_start": "23:30", "status": "Low PI"}, after_writing="tally"
    )
    assert collect_rows(report_df) == [
        ("W-1", at("00:00"), "Low PI", 1),
        ("W-1", at("21:00"), "Low PI", 1),
    ]


def make_upload(upload_id, well, uploaded_at, *times, **overrides):
    csv_text = "\n".join(["Reading Time", *(str(at(time)) for time in times)])
    return {
        "upload_id": upload_id,
        "well": well,
        "uploaded_at": uploaded_at,
        "sensor_csv": csv_text,
        **overrides,
    }


def test_only_newer_upload_overwrites_well_rows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "uploads", live_upload_tables)
    feeder.send(
        *(
            make_upload(upload_id, well, "08:00", "01:00")
            for upload_id, well in enumerate(["EMPTIED", "KEPT", "RENEWED"])
        )
    )
    second_batch = (
        make_upload(3, "EMPTIED", "09:00"),
        make_upload(4, "KEPT", "07:00", "02:00"),
        make_upload(5, "RENEWED", "08:00", "03:00"),
    )
    stored_df = feeder.send_with_a_crash(*second_batch, after_writing="current")
    expected = [("KEPT", at("01:00"), 1), ("RENEWED", at("03:00"), 5)]
    assert collect_rows(stored_df, "well", "window_start", "upload_id") == expected
    assert load_table(spark, f"{tmp_path}/half_hours.csv").count() == len(expected)


def test_upload_store_merge_is_order_independent_and_idempotent(spark, tmp_path):
    older = make_upload(1, "W", "08:00", prod_csv="\ufeffé\r\n")
    newer = make_upload(2, "W", "09:00", "01:00")
    rejected = make_upload(3, "W", "10:00", sensor_csv=None, prod_csv="refused")
    upload_store = UploadStore(spark, str(tmp_path))
    for batch in ([newer], [older, rejected], [older, rejected]):
        upload_store.merge(table(spark, "uploads", batch))
    assert collect_rows(upload_store.inventory()) == [("W", 2, at("09:00"), 32, 1, 7)]
    assert upload_store.current("prod_csv").first().prod_csv == older["prod_csv"]
    assert upload_store.table.read_last_batch().count() == 0


STREAMED_TABLES = {
    "stream_window_slopes": "pump_readings",
    "stream_shut_in_alerts": "pump_readings",
    "stream_window_status": "pump_readings",
    "stream_rate_estimates": "pump_readings",
    "stream_latest_values": "pump_readings",
    "stream_dominant_status": "status_log",
    "stream_upload_refresh": "uploads",
}


def append_table_files(
    target_dir, source_dir: str, table_name: str, n_files: int
) -> str:
    """Split a table into 14 part files and write the first ``n_files``, leaving existing parts untouched."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    path = target_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    for other_table in set(TABLE_SCHEMAS) - {table_name}:
        shutil.copy(f"{source_dir}/{other_table}.parquet", target_dir)
    for part in range(len(list(path.iterdir())), n_files):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 14))),
            path / f"part-{part}.parquet",
        )
    return str(target_dir)


def test_streams_process_new_files_after_restart(spark, odd_fleet, tmp_path):
    def assert_stream_resumes(job_name: str, file_counts: tuple[int, ...]) -> None:
        case_dir = tmp_path / f"{job_name}-{file_counts[-1]}-{len(file_counts)}"
        for n_files in file_counts:
            data_dir = append_table_files(
                case_dir / "in", odd_fleet, STREAMED_TABLES[job_name], n_files
            )
            result_df = getattr(jobs, job_name)(
                spark, data_dir, output_dir=f"{case_dir}/out"
            )
            assert_same_rows(
                result_df.toArrow(),
                run_sql(getattr(jobs_sql, job_name.upper()), data_dir),
            )

    cases = [(job_name, (3, 5, 14)) for job_name in STREAMED_TABLES]
    cases += [
        ("stream_window_slopes", file_counts) for file_counts in ((3, 13), (12, 14))
    ]
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_stream_resumes, *zip(*cases)))


def test_replay_splits_single_file_into_batches_and_rejects_later_changes(
    spark, tmp_path
):
    def run_stream(n_readings: int):
        data_dir = write_tables(
            tmp_path / "in", pump_readings=[{"reading_time": "02:00"}] * n_readings
        )
        return jobs.stream_window_slopes(spark, data_dir, output_dir=f"{tmp_path}/out")

    assert collect_rows(run_stream(24), "n_readings") == [(24,)]
    assert len(list(tmp_path.glob("out/table/batch-*"))) == N_LOADS
    with pytest.raises(ValueError, match="has changed or gone"):
        run_stream(25)


@pytest.mark.parametrize("name", ["incremental_slope_merge", "stream_sealed_windows"])
def test_incremental_run_processes_only_new_readings(spark, odd_fleet, tmp_path, name):
    initial_df = read_table(spark, odd_fleet, "pump_readings").filter(
        "reading_id <= 150"
    )
    initial_df.write.parquet(f"{tmp_path}/pump_readings.parquet")
    for data_dir, n_loads in ((str(tmp_path), 1), (odd_fleet, 1), (odd_fleet, 5)):
        result_df = getattr(jobs, name)(
            spark, data_dir, output_dir=f"{tmp_path}/out", n_loads=n_loads
        )
    assert_same_rows(
        result_df.toArrow(), run_sql(getattr(jobs_sql, name.upper()), odd_fleet)
    )
