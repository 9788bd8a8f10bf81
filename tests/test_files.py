"""Tests for reading uploaded files and writing tables. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from liftwatch.plans import charts, exports, ingest
from liftwatch.schema import SENSOR_HEADERS
from liftwatch.sources import delimited, sensor_files
from liftwatch.sources.files import load_table, save_table
from liftwatch.sources.well_tables import read_per_well, write_per_well
from tests.building import at, collect_column, collect_rows, series, table, write_tables
from tests.comparing import run_sql
from tests.odd_fleet import WELLS

AMPS_HEADER = SENSOR_HEADERS["amps"]
SENSOR_FILE = "\r\n".join(
    [
        f'\ufeff{AMPS_HEADER},"Reading Time",Location,{AMPS_HEADER}',
        '1.5,2025-03-30 02:30:00," A, ""B""",9',
        "",
        '2.5,"2025-03-30 02:31:00',
        "3.5,2025-03-30 02:32:00,A,9,surplus",
        "NA,soon",
        "",
    ]
)


def test_ingest_writes_readings_and_reports_rejected_lines_and_files(spark, tmp_path):
    texts = [SENSOR_FILE, None, "\nReading Time", "Timestamp\n2025-03-30 02:30:00"]
    data_dir = write_tables(tmp_path, uploads=[{"sensor_csv": text} for text in texts])
    readings_df = ingest.sensor_file_ingest(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(
        readings_df, "line_no", "site_name", "reading_time", "amps", "frequency"
    ) == [
        (2, ' A, "B"', at("02:30"), 1.5, None),
        (6, None, None, None, None),
    ]
    dropped_df = load_table(spark, f"{tmp_path}/out/dropped_lines.parquet")
    assert collect_rows(dropped_df, "line_no", "fault") == [
        (3, "empty"),
        (4, "odd_quotes"),
        (5, "too_many_cells"),
    ]
    rejected_df = load_table(spark, f"{tmp_path}/out/rejected_files.parquet")
    assert collect_rows(rejected_df, "upload_id", "verdict") == [
        (2, "no_file"),
        (3, "no_header"),
        (4, "no_time_column"),
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(9)

    def random_cell() -> str:
        return "".join(rng.choices('a,,""  \\é井\t#', k=rng.randrange(6)))

    files, expected = [], []
    for key in range(12):
        columns, buffer = rng.sample("abc", 3), io.StringIO()
        rows = [
            {name: random_cell() for name in columns}
            for _ in range(rng.choice([1, 499, 500, 501, 1000]))
        ]
        newline = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
        writer.writerows([columns, *(row.values() for row in rows)])
        files.append(
            (key, buffer.getvalue().rstrip("\r\n") if key % 2 else buffer.getvalue())
        )
        expected += [
            (key, line_no, *(row[name] or None for name in "abc"))
            for line_no, row in enumerate(rows, start=2)
        ]
    files_df = delimited.with_header(
        spark.createDataFrame(files, "key int, text string"), "text"
    )
    assert (
        collect_rows(
            delimited.read_valid_rows(
                files_df, "text", "key", {name: name for name in "abc"}
            )
        )
        == expected
    )


def test_strict_ingest_fails_on_invalid_timestamp_but_allows_empty(spark, tmp_path):
    data_dir = write_tables(tmp_path, uploads=[{"sensor_csv": SENSOR_FILE}])
    with pytest.raises(Exception, match="Unreadable time: soon"):
        ingest.sensor_file_ingest(spark, data_dir, strict=True)
    valid_df = table(
        spark, "uploads", [{"sensor_csv": SENSOR_FILE.replace("soon", "")}]
    )
    assert collect_column(
        sensor_files.parse_readings(valid_df, strict=True), "reading_time", "line_no"
    ) == [at("02:30"), None]


def test_added_columns_are_reported(spark, tmp_path):
    text = (
        ",".join(header for header in SENSOR_HEADERS.values() if header != AMPS_HEADER)
        + "\nA"
    )
    data_dir = write_tables(tmp_path, uploads=[{"sensor_csv": text}])
    result_df = ingest.sensor_default_columns(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(result_df, "amps", "frequency", "slope") == [(50.0, None, 0.0)]
    added_df = load_table(spark, f"{tmp_path}/out/added_columns.parquet")
    assert collect_rows(added_df) == [(1, "W-1", "amps"), (1, "W-1", "slope")]


def test_invalid_production_files_are_reported(spark, tmp_path):
    texts = [
        "WC,Date\n100.00\xa0,7-Mar-25",
        "Day" + ",x" * 11 + '\n7-Mar-25,"1,200"',
        None,
    ]
    data_dir = write_tables(tmp_path, uploads=[{"prod_csv": text} for text in texts])

    production_df = ingest.production_file_ingest(
        spark, data_dir, output_dir=f"{tmp_path}/sheets"
    )
    assert collect_rows(production_df, "upload_id", "fwhp") == [(2, 1200.0)]
    assert collect_rows(
        load_table(spark, f"{tmp_path}/sheets/rejected_files.parquet")
    ) == [(1, "W-1", 2)]

    watercut_df = ingest.watercut_file_load(
        spark, data_dir, output_dir=f"{tmp_path}/watercut"
    )
    assert collect_rows(watercut_df, "wc_raw", "wc_plain", "wc") == [
        ("100.00\xa0", None, 100.0)
    ]
    rejected_df = load_table(spark, f"{tmp_path}/watercut/rejected_files.parquet")
    assert collect_rows(rejected_df) == [(2, "W-1", ["prod_date", "wc"])]


@pytest.mark.parametrize("name", ["table.CSV", "table.Parquet"])
def test_save_table_round_trips_and_overwrites_existing_output(spark, tmp_path, name):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "null",
        "井",
        "\t",
        "\ufeffa",
    ]
    values = {"reading_time": "02:30:00.000001", "amps": 0.1 + 0.2, "vibration": 5e-324}
    rows = [{"site_name": text, **values} for text in texts]
    readings_df = table(spark, "pump_readings", rows)
    for columns in (
        readings_df.columns,
        ["site_name", "reading_id"],
        ["reading_id", "site_name"],
    ):
        df = readings_df.select(*columns)
        save_table(df, f"{tmp_path}/new/folder/{name}")
        assert collect_rows(
            load_table(spark, f"{tmp_path}/new/folder/{name}", df.schema)
        ) == collect_rows(df)


def test_rejects_unknown_file_extensions_and_missing_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="suffixes"):
        save_table(series(spark, "amps"), f"{tmp_path}/table.txt")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_table(spark, f"{tmp_path}/missing.csv")


def test_partitions_by_well_and_overwrites_only_selected_partitions(spark, tmp_path):
    path = f"{tmp_path}/statuses.csv"
    wells = [*WELLS, "x" * 300]
    initial_df = table(
        spark, "status_log", ({"well": well, "status": "old"} for well in wells)
    )
    write_per_well(initial_df, path, ["window_start"])
    assert len(
        {folder.name.lower() for folder in tmp_path.glob("statuses.csv/*=*")}
    ) == len(wells)

    rerun_df = table(spark, "status_log", [{"well": wells[0], "status": "new"}])
    write_per_well(
        rerun_df,
        path,
        ["window_start"],
        wells=initial_df.filter(initial_df.well.isin(wells[:2])),
    )
    status_by_well = dict(
        collect_rows(read_per_well(spark, path, initial_df.schema), "well", "status")
    )
    assert status_by_well == {wells[0]: "new", **dict.fromkeys(wells[2:], "old")}


def test_overwrite_removes_stale_part_files_and_failed_write_preserves_output(
    spark, tmp_path
):
    def write_rows(n_rows: int, id_expr: str = "id") -> None:
        df = spark.range(n_rows).selectExpr("'W' AS well", "id")
        write_per_well(df, path, ["id"], columns=[expr(f"{id_expr} AS id")])

    path = f"{tmp_path}/table.parquet"
    write_rows(100)
    assert len(list(tmp_path.glob("table.parquet/*=W/*"))) > 1
    write_rows(1)
    with pytest.raises(Exception, match="lost"):
        write_rows(100, "if(id < 99, id, raise_error('lost'))")
    assert collect_rows(read_per_well(spark, path, "id bigint")) == [(0,)]
    assert [folder.name for folder in tmp_path.glob("table.parquet/*")] == [
        "well_folder=W"
    ]


def test_well_readings_are_sorted_across_part_files(spark, odd_fleet, tmp_path):
    exports.sorted_readings_export(spark, odd_fleet, output_dir=str(tmp_path))
    files = sorted(tmp_path.glob("readings.parquet/*=BIG-1/*.parquet"))
    written_ids = [
        reading_id
        for file in files
        for reading_id in pq.ParquetFile(file).read()["reading_id"].to_pylist()
    ]
    query = "select * from pump_readings where well = 'BIG-1' order by reading_time nulls last, reading_id"
    expected = run_sql(query, odd_fleet)
    assert len(files) > 1
    assert written_ids == expected["reading_id"].to_pylist()
    assert pq.read_schema(files[0]).names == expected.column_names


def test_predictions_are_exported_as_plain_csv(spark, odd_fleet, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", like=odd_fleet, pump_readings=[{"reading_time": "02:30:15.9"}]
    )
    exports.prediction_export(spark, data_dir, output_dir=str(tmp_path))
    for model in ("discharge_pressure", "virtual_rate"):
        [file] = tmp_path.glob(f"{model}_predictions.csv/*=W-1/*.csv")
        [row] = csv.DictReader(file.read_text().splitlines())
        assert (row["timestamp"], len(row["prediction"].split(".")[1])) == (
            "2025-03-30 02:30:15",
            4,
        )


def test_no_predictions_are_written_without_readings(spark, odd_fleet, tmp_path):
    data_dir = write_tables(tmp_path / "in", like=odd_fleet, pump_readings=[])
    assert (
        exports.prediction_export(spark, data_dir, output_dir=f"{tmp_path}/out").count()
        == 0
    )
    assert not (tmp_path / "out").exists()


def test_chart_payload_preserves_null_slope_positions(spark, tmp_path):
    readings = [
        {"reading_time": time, "amps": amps}
        for time, amps in (("01:00", 1), ("02:00", 1), ("02:00:01", 3))
    ]
    data_dir = write_tables(
        tmp_path,
        pump_readings=readings,
        status_log=[{"window_start": "22:00", "status": "Low PI"}],
    )
    charts.slope_chart_payload(spark, data_dir, output_dir=str(tmp_path))
    payload = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("charts.json/*.json"))
    )
    assert payload["times"] == ["2025-03-30 01:00:00", "2025-03-30 02:00:00"]
    assert (payload["series"]["A"], payload["series"]["R"]) == (
        [None, 2.0],
        [None, None],
    )
    assert payload["bands"] == [
        {
            "start": "2025-03-30 21:00:00",
            "end": "2025-03-31 00:00:00",
            "label": "Low PI",
        }
    ]
