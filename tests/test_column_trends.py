"""Tests for means and slopes of numeric columns. All exports, including the malformed lines, are synthetic."""

from __future__ import annotations

from pytest import approx

from liftwatch.plans.ingest import column_trend_scan
from liftwatch.sources.files import load_table
from tests.building import at, write_text_files, collect_rows

GAUGES_CSV = """Casing,Reading Time,"Casing",,Remark,Half
1,2025-03-30 01:00:00,NA,5,ok,1
oops,2025-03-30 01:00:05,#N/A,,7,x
21,2025-03-30 01:00:10, 8 ,null,fine
99,never,99,99,99,99
99,2025-03-30 01:00:20,99,99,99,99,one too many
4,3/30/2025 2:10
"""


def test_computes_means_and_slopes_for_all_numeric_columns(spark, tmp_path):
    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_rows(load_table(spark, f"{tmp_path}/out/{name}.csv"), *columns)

    files = {
        "A.csv": GAUGES_CSV,
        "B.csv": "Remark,Reading Time\n3,2025-03-30T01:00:00",
        "C.csv": "Casing\n1",
    }
    folder = write_text_files(tmp_path / "exports", files)
    assert collect_rows(
        column_trend_scan(spark, folder, output_dir=f"{tmp_path}/out")
    ) == [
        ("A", 1, at("01:00"), "Casing", 2, 11, approx(2)),
        ("A", 1, at("02:00"), "Casing", 1, 4, None),
        ("A", 3, at("01:00"), "Casing", 1, 8, None),
        ("A", 3, at("02:00"), "Casing", 0, None, None),
        ("A", 4, at("01:00"), "", 1, 5, None),
        ("A", 4, at("02:00"), "", 0, None, None),
    ]
    assert read_output(
        "columns", "well", "column_no", "n_numbers", "n_texts", "is_numeric"
    )[:6] == [
        ("A", "1", "3", "1", "true"),
        ("A", "2", "0", "4", "false"),
        ("A", "3", "1", "0", "true"),
        ("A", "4", "1", "0", "true"),
        ("A", "5", "1", "2", "false"),
        ("A", "6", "1", "1", "false"),
    ]
    grid = read_output("grid", "column_no", "window_start", "mean_value")
    assert [mean for *_, mean in grid[:3]] == ["11.0", None, "4.0"]
    assert read_output("rejected_files", "well", "verdict") == [("C", "no_time_column")]

    rerun_df = column_trend_scan(
        spark, folder, wells=["B"], infer_times=True, output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(rerun_df) == [("B", 1, at("01:00"), "Remark", 1, 3, None)]
    assert read_output("slopes", "well") == [*[("A",)] * 6, ("B",)]
