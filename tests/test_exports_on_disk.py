"""Tests for reading sensor exports and flow tests from disk. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import io
import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count, count_if, spark_partition_id
from pyspark.sql.datasource import EqualTo, In, IsNotNull

from liftwatch.plans import ingest, stages
from liftwatch.schema import SENSOR_HEADERS
from liftwatch.settings import RANGE_BYTES
from liftwatch.sources import byte_ranges, disk_files
from liftwatch.sources.disk_files import DiskFiles, find_files
from liftwatch.sources.files import load_table
from liftwatch.sources.folder_source import PushdownFileListingReader
from liftwatch.sources.job_input import load_input
from liftwatch.sources.sensor_files import parse_readings
from tests.building import at, write_text_files, collect_rows, table
from tests.plain_fleet import complete, make_sensor_csv, write_simple_fleet

AMPS = SENSOR_HEADERS["amps"]
RATE = SENSOR_HEADERS["virtual_rate"]


@pytest.fixture
def exports(tmp_path) -> str:
    files = {
        "A+B #1 (50%) [x]{y}.csv": f"\ufeffReading Time,{AMPS},{AMPS}\r\n3/30/2025 2:30,10,99\r\n\r\nnever,NA\r\n",
        "C.2.csv": f"{RATE},Location,Reading Time\n7,Elsewhere,2025-03-30 01:00:00",
        "EMPTY.csv": "",
        "UNTIMED.csv": f"Time,{AMPS}\n1,2",
        **dict.fromkeys(
            ["_B.csv", ".C.csv", "B:1.csv"], "Reading Time\n3/30/2025 2:30"
        ),
        **dict.fromkeys(
            ["D.txt", "D.csv.bak", "D.CSV"], "Reading Time\n3/30/2025 2:30"
        ),
    }
    return write_text_files(tmp_path / "exports", files)


def test_parses_each_file_with_its_own_header(spark, exports, tmp_path):
    readings_df = ingest.export_scan(spark, exports, output_dir=f"{tmp_path}/out")
    assert collect_rows(
        readings_df,
        "well",
        "line_no",
        "site_name",
        "reading_time",
        "amps",
        "virtual_rate",
    ) == [
        (".C", 2, None, at("02:30"), None, None),
        ("A+B #1 (50%) [x]{y}", 2, None, at("02:30"), 10, None),
        ("A+B #1 (50%) [x]{y}", 4, None, None, None, None),
        ("B:1", 2, None, at("02:30"), None, None),
        ("C.2", 2, "Elsewhere", at("01:00"), None, 7),
        ("_B", 2, None, at("02:30"), None, None),
    ]
    rejected_df = load_table(spark, f"{tmp_path}/out/rejected_files.parquet")
    assert collect_rows(rejected_df) == [
        ("EMPTY", "no_header"),
        ("UNTIMED", "no_time_column"),
    ]


def test_selects_files_by_well_glob_or_path(spark, exports):
    assert collect_rows(
        ingest.export_scan(spark, f"{exports}/*.csv", wells=["C.2"]), "well"
    ) == [("C.2",)]
    assert collect_rows(
        ingest.export_scan(spark, f"{exports}/D.txt", wells=["OWN"]), "well"
    ) == [("OWN",)]
    with pytest.raises(FileNotFoundError, match="'D'"):
        ingest.export_scan(spark, exports, wells=["C.2", "D"])
    with pytest.raises(FileNotFoundError, match="nothing at"):
        ingest.export_scan(spark, f"{exports}-mistyped")


def test_well_filter_is_pushed_down_to_source(spark, exports, monkeypatch):
    """The physical plan has no Filter node, so the data source must be pruning the files."""

    def capture_plan(df, original_materialise=disk_files.materialise):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialise(df)

    plans = []
    monkeypatch.setattr(disk_files, "materialise", capture_plan)
    assert collect_rows(find_files(spark, exports, ["_B", "B:1"]), "well") == [
        ("B:1",),
        ("_B",),
    ]
    assert "BatchScan well_files" in plans[0] and not re.search(r"\bFilter ", plans[0])

    # The folder is missing, so a listing would fail.
    reader = PushdownFileListingReader(
        {
            "folders": json.dumps([f"file:{exports}/missing"]),
            "pattern": "*",
            "suffix": ".csv",
        }
    )
    filters = [
        In(("well",), ("A", "../C.2", None)),
        IsNotNull(("well",)),
        EqualTo(("size",), 1),
    ]
    assert list(reader.pushFilters(filters)) == filters[1:]
    assert (reader.wells, list(reader.read(*reader.partitions()))) == (
        {"A", "../C.2"},
        [],
    )


@settings(database=None, deadline=None, max_examples=500)
@given(strategies.text("aé\r\n", max_size=24), strategies.integers(1, 9))
def test_byte_ranges_of_any_size_yield_each_line_once_with_line_number(
    text, range_bytes
):
    content = text.encode()
    actual = []
    line_offset = 0

    def read_range(read_fn, start: int) -> list[tuple]:
        (file := io.BytesIO(content)).seek(start)
        end = min(start + range_bytes, len(content))
        return list(
            read_fn(
                file, {"start": start, "end": end, "size": len(content), "codec": None}
            )
        )

    for start in range(0, max(len(content), 1), range_bytes):
        [(n_line_feeds, first_line)] = read_range(byte_ranges.survey, start)
        actual += [] if start else [(1, first_line)]
        for chunk_line_offset, chunk in read_range(byte_ranges.pieces, start):
            actual += enumerate(
                chunk.split("\n"), start=2 + line_offset + chunk_line_offset
            )
        line_offset += n_line_feeds
    assert (
        actual
        == list(enumerate(re.split(r"\r?\n", text), start=1))[
            : -1 if text.endswith("\n") else None
        ]
    )


def test_large_file_is_split_across_tasks_and_read_in_place(spark, configure, tmp_path):
    configure(RANGE_BYTES, 300_000)
    folder = write_text_files(
        tmp_path / "exports", {"LONG.csv": "\n".join(map(str, range(1, 200_001)))}
    )
    exports = DiskFiles.read(find_files(spark, folder))
    lines_df = exports.lines_of(exports.files).withColumn("task", spark_partition_id())
    line_no_matches = col("line") == col("line_no").cast("string")
    assert collect_rows(lines_df.agg(count_if(line_no_matches), count("*"))) == [
        (199_999, 199_999)
    ]
    assert lines_df.select("task").distinct().count() > 1
    write_text_files(tmp_path / "exports", {"LONG.csv": "shorter"})
    with pytest.raises(PythonException, match="has changed"):
        lines_df.count()


def test_same_size_rewrite_raises_instead_of_using_stale_header(spark, tmp_path):
    folder = write_text_files(tmp_path / "exports", {"A.csv": "Reading Time,UWI\nx,y"})
    readings_df = ingest.export_scan(spark, folder)
    write_text_files(tmp_path / "exports", {"A.csv": "UWI,Reading Time\ny,x"})
    with pytest.raises(PythonException, match="has changed"):
        readings_df.collect()


def test_reading_ids_are_unique_despite_well_name_hash_collision(spark, tmp_path):
    folder = write_text_files(
        tmp_path / "exports",
        dict.fromkeys(["HXT-882.csv", "UYH-69.csv"], "Reading Time\nx\ny"),
    )
    assert (
        len(set(collect_rows(load_input(spark, "", folder).readings, "reading_id")))
        == 4
    )


def test_disk_files_match_uploads_regardless_of_split_size(spark, odd_fleet, tmp_path):
    texts = [
        *filter(
            None,
            pq.read_table(f"{odd_fleet}/uploads.parquet")["sensor_csv"].to_pylist(),
        )
    ]
    texts += [
        f"{bom}Reading Time,UWI\n,a\rb\r\r\n,c\r{newline}"
        for bom in ("", "\ufeff")
        for newline in ("", "\n")
    ]
    folder = write_text_files(
        tmp_path / "exports", {f"{i}.csv": text for i, text in enumerate(texts)}
    )
    uploads_df = table(
        spark,
        "uploads",
        [{"well": str(i), "sensor_csv": text} for i, text in enumerate(texts)],
    )
    split_session = spark.newSession()
    split_session.conf.set(RANGE_BYTES.key, 900)

    readings_df = ingest.export_scan(split_session, folder)
    assert collect_rows(readings_df) == collect_rows(
        parse_readings(uploads_df), *readings_df.columns
    )
    split_rows, unsplit_rows = (
        collect_rows(load_input(session, "", folder).readings)
        for session in (split_session, spark)
    )
    assert split_rows == unsplit_rows
    assert len({reading_id for reading_id, *_ in unsplit_rows}) == len(unsplit_rows)


def test_joins_flow_tests_to_daily_estimates(spark, tmp_path, monkeypatch):
    readings_with_null = [
        complete("01:00", None, site_name="Unused"),
        complete("01:01", 10),
        complete("01:02", 50),
    ]
    exports = {
        "ONE.csv": make_sensor_csv(*readings_with_null),
        "TWO.csv": make_sensor_csv(
            complete("05:00", 0, frequency=0, discharge_psi=None)
        ),
        "LOST.csv": make_sensor_csv(complete("01:00", 10, site_name="site")),
        "GAPS.csv": make_sensor_csv(complete("01:00", 10, uwi=None)),
    }
    flow_test_csv = ",,,,,,,,\n3/30/2025 9:00,,,,,,,,900\n3/31/2025 9:00,,,,,,,,800\n"
    paths = {
        "sensor_path": write_text_files(tmp_path / "exports", exports),
        "flow_test_path": write_text_files(
            tmp_path / "tests", {"Site.csv": flow_test_csv, "Unused.csv": flow_test_csv}
        ),
    }
    wells_read, original_read = [], DiskFiles.read
    monkeypatch.setattr(
        DiskFiles,
        "read",
        lambda files: wells_read.append(collect_rows(files, "well"))
        or original_read(files),
    )
    result_df = stages.export_rate_check(
        spark, write_simple_fleet(tmp_path), output_dir=f"{tmp_path}/out", **paths
    )
    day = date(2025, 3, 30)
    assert collect_rows(result_df) == [
        ("ONE", 2, "Site.csv", day, 900, 2, 1000),
        ("TWO", 2, "Site.csv", day, 900, 1, 0),
    ]
    assert wells_read[1] == [("Site",)]
    unmatched_df = load_table(spark, f"{tmp_path}/out/unmatched.csv")
    assert collect_rows(unmatched_df, "well", "fault") == [
        ("GAPS", "no_complete_readings"),
        ("LOST", "no_flow_test_file"),
    ]
    stage_dfs = (
        load_table(spark, f"{tmp_path}/out/{stage}/readings.parquet")
        for stage in ("pressure", "rate")
    )
    assert [df.count() for df in stage_dfs] == [6, 4]
