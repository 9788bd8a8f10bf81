"""Tests for streaming stored tables in place, without copying their data."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftwatch.schema import TABLE_SCHEMAS
from liftwatch.sources import parquet_pieces
from liftwatch.sources.parquet_pieces import read_split_batches
from liftwatch.sources.tables import read_table
from liftwatch.streaming import jobs
from liftwatch.streaming.live import LiveTable
from liftwatch.streaming.replay import TableStreamSource, replay, replay_in_order
from tests.building import build_arrow_table, at, collect_rows, table

ID_SCHEMA = pa.schema({"id": pa.int64()})


def read_split_ids(path, split_index: int, n_splits: int, **bounds) -> list[int]:
    split_spec = dict(
        name="",
        size=path.stat().st_size,
        piece=split_index,
        n_pieces=n_splits,
        bounds=json.dumps(bounds),
    )
    return [
        row_id
        for batch in read_split_batches(f"file:{path}", split_spec, ID_SCHEMA)
        for row_id in batch["id"].to_pylist()
    ]


def make_recording_job(batches: list, *columns: str):
    """Return a streaming job that only appends each micro-batch's rows to `batches`."""

    def job(stream, output_dir: str) -> LiveTable:
        return LiveTable(
            stream,
            output_dir,
            lambda batch_df, _: batches.append(collect_rows(batch_df, *columns)),
            [],
            lambda: None,
        )

    return job


@settings(database=None, deadline=None)
@given(st.integers(0, 40), st.integers(1, 15), st.integers(1, 12), st.integers(1, 5))
def test_splits_read_each_row_exactly_once(
    tmp_path_factory, n_rows, row_group_size, n_splits, batch_size
):
    path = tmp_path_factory.getbasetemp() / "pieces.parquet"
    pq.write_table(
        pa.table([range(n_rows)], schema=ID_SCHEMA), path, row_group_size=row_group_size
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parquet_pieces, "_BATCH_ROWS", batch_size)
        splits = [
            read_split_ids(path, split_index, n_splits)
            for split_index in range(n_splits)
        ]
    assert sum(splits, []) == list(range(n_rows))
    if n_rows >= n_splits * row_group_size:
        assert all(row_ids[0] % row_group_size == 0 for row_ids in splits)


def test_row_groups_outside_bounds_are_pruned(tmp_path):
    path = tmp_path / "ids.parquet"
    pq.write_table(
        pa.table([[*range(25), None]], schema=ID_SCHEMA), path, row_group_size=10
    )
    # Corrupt the first row group so that any attempt to read it fails.
    with path.open("r+b") as file:
        file.seek(4)
        file.write(bytes(60))
    assert read_split_ids(path, 0, 1, id=[18, 21]) == [18, 19, 20, 21]
    with pytest.raises(OSError):
        read_split_ids(path, 0, 1, id=[9, 21])


def test_partitioned_table_replay_matches_batch_read(spark, tmp_path):
    rows = [
        {"well": "007 a/b=%", "amps": 1.5, "reading_time": "02:30:00.000001"},
        {"site_name": "North"},
    ]
    source_df = (
        table(spark, "pump_readings", rows)
        .drop("vibration")
        .withColumnRenamed("amps", "Amps")
    )
    source_df.write.parquet(
        f"{tmp_path}/pump_readings.parquet", partitionBy=["well", "site_name"]
    )
    replay(
        spark,
        str(tmp_path),
        "pump_readings",
        make_recording_job(batches := []),
        f"{tmp_path}/out",
    )
    expected = collect_rows(
        read_table(spark, str(tmp_path), "pump_readings"),
        *TABLE_SCHEMAS["pump_readings"],
    )
    assert sorted(sum(batches, [])) == expected


def test_replay_copies_no_rows_and_detects_same_size_rewrite(spark, tmp_path):
    def write_readings(amps: int) -> os.stat_result:
        rows = [{"reading_time": "02:00", "amps": amps}] * 20_000
        pq.write_table(
            build_arrow_table("pump_readings", rows), path, compression="none"
        )
        return path.stat()

    path = tmp_path / "pump_readings.parquet"
    options = {"output_dir": f"{tmp_path}/out"}
    original_stat = write_readings(11)
    assert collect_rows(
        jobs.stream_latest_values(spark, str(tmp_path), **options), "latest_value"
    ) == [(11,)]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("out/inbox/*/*"))
        < original_stat.st_size / 20
    )
    assert write_readings(77).st_size == original_stat.st_size
    with pytest.raises(ValueError, match="has changed or gone"):
        jobs.stream_latest_values(spark, str(tmp_path), **options)


def test_ordered_replay_resumes_interrupted_run_before_loading_new_readings(
    spark, tmp_path, monkeypatch
):
    def run_replay(*times: str | None) -> None:
        readings = build_arrow_table(
            "pump_readings", [{"reading_time": time} for time in times]
        )
        pq.write_table(readings, tmp_path / "pump_readings.parquet")
        replay_in_order(
            spark,
            str(tmp_path),
            "reading_time",
            make_recording_job(batches, "reading_time"),
            f"{tmp_path}/out",
            2,
        )

    def fail_after_first_load(
        source, *args, original_deliver=TableStreamSource.deliver, **kwargs
    ):
        if source.n_loads:
            raise ConnectionError
        original_deliver(source, *args, **kwargs)

    batches = []
    initial_times = ("09:00", None, "01:00", "08:00")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStreamSource, "deliver", fail_after_first_load)
        run_replay(*initial_times)
    run_replay(*initial_times, "02:00")
    assert batches == [
        [(at("01:00"),)],
        [(at("08:00"),), (at("09:00"),)],
        [(at("02:00"),)],
    ]


def test_large_file_is_split_across_tasks(spark, tmp_path):
    source = TableStreamSource(spark, str(tmp_path), "pump_readings", f"{tmp_path}/out")
    source.deliver(
        spark.createDataFrame(
            [("", 800 << 20, 0)], "name string, size bigint, modified bigint"
        ),
        1,
    )
    assert spark.read.parquet(f"{tmp_path}/out/inbox/0").count() >= 48


def test_state_store_row_count_tracking_is_disabled(spark, tmp_path):
    def record_conf(batch_df, _) -> None:
        conf_values.add(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
            )
        )

    def job(stream, output_dir: str) -> LiveTable:
        return LiveTable(stream, output_dir, record_conf, [], lambda: None)

    conf_values = set()
    pq.write_table(
        build_arrow_table("pump_readings", [{}]), tmp_path / "pump_readings.parquet"
    )
    replay(spark, str(tmp_path), "pump_readings", job, f"{tmp_path}/out")
    assert conf_values == {"false"}
