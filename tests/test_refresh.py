"""Tests for incrementally refreshing stores from a source directory, using synthetic files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from liftwatch.plans import stages
from liftwatch.sources.disk_files import find_files
from liftwatch.sources.export_ledger import ExportLedger
from tests.building import at, get_file_mtimes, write_text_files, collect_rows
from tests.plain_fleet import complete, make_sensor_csv, write_simple_fleet

N_STAGE_TABLES = 12


def trend(start_amps: int, end_amps: int, **overrides) -> list[dict]:
    return [
        complete("01:00:00", start_amps, **overrides),
        complete("01:00:10", end_amps, **overrides),
    ]


STEADY, RISING, FALLING = (make_sensor_csv(*trend(50, amps)) for amps in (50, 60, 40))


def n_rows(file: Path) -> int:
    return (
        pq.read_metadata(file).num_rows
        if file.suffix == ".parquet"
        else len(file.read_text().splitlines()) - 1
    )


def test_ledger_reprocesses_files_from_interrupted_run(spark, tmp_path):
    def run_refresh(
        *wells: str, compare_all: bool = False, fail: bool = False
    ) -> tuple:
        ledger = ExportLedger(spark, f"{tmp_path}/ledger")
        with ledger.run(
            find_files(spark, str(export_dir), wells, required=False),
            wells,
            compare_all,
        ) as (run_no, changes):
            if fail:
                raise ConnectionError
        return run_no, collect_rows(changes, "well", "change")

    export_dir = Path(
        write_text_files(tmp_path / "exports", {"A.csv": STEADY, "B.csv": STEADY})
    )
    assert run_refresh() == (1, [("A", "added"), ("B", "added")])
    write_text_files(export_dir, {"A.csv": RISING, "C.csv": STEADY})
    with pytest.raises(ConnectionError):
        run_refresh(fail=True)
    write_text_files(export_dir, {"A.csv": STEADY})
    (export_dir / "C.csv").unlink()
    assert run_refresh() == (2, [("A", "replaced"), ("C", "removed")])

    mtime_ns = (export_dir / "B.csv").stat().st_mtime_ns
    write_text_files(export_dir, {"A.csv": FALLING, "B.csv": FALLING})
    os.utime(export_dir / "B.csv", ns=(mtime_ns, mtime_ns))
    assert run_refresh("B", "C", compare_all=True) == (3, [("B", "replaced")])


@pytest.mark.parametrize(
    "name", ["pressure_backfill", "virtual_rate", "slope_features", "failure_rules"]
)
def test_single_well_stage_run_preserves_other_partitions(spark, tmp_path, name):
    def run_stage(amps: int, **options) -> set:
        data_dir = write_simple_fleet(
            tmp_path / "tables",
            pump_readings=[*trend(50, amps, well="A"), *trend(50, amps, well="B")],
        )
        job = getattr(stages, f"{name}_job")
        return set(
            collect_rows(
                job(spark, data_dir, output_dir=f"{tmp_path}/out", **options), "well"
            )
        )

    assert run_stage(50) == {("A",), ("B",)}
    mtimes_a, mtimes_b = (
        get_file_mtimes(tmp_path, f"out/*/*={well}/*") for well in "AB"
    )
    assert run_stage(60, wells=["A"]) == {("A",)}
    assert get_file_mtimes(tmp_path, "out/*/*=B/*") == mtimes_b != {}
    assert not mtimes_a.items() & get_file_mtimes(tmp_path, "out/*/*=A/*").items()
