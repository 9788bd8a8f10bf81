"""Tests for compressed sensor exports. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
)

from liftwatch.plans import ingest
from liftwatch.settings import RANGE_BYTES
from liftwatch.sources.compression import is_intact
from liftwatch.sources.disk_files import DiskFiles, find_files
from liftwatch.sources.files import load_table
from tests.building import at, write_text_files, collect_rows
from tests.plain_fleet import complete, make_sensor_csv


def zipped(*contents: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("exports")
        for i, content in enumerate(contents):
            archive.writestr(f"exports/{i}.csv", content)
    return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zip": zipped,
}


def test_all_codecs_match_uncompressed_lines(spark, odd_fleet, tmp_path):
    def read_exports(path: str) -> tuple[list, list]:
        exports = DiskFiles.read(find_files(spark, path))
        return collect_rows(exports.files, "well", "first_line"), collect_rows(
            exports.lines_of(exports.files.select("well"))
        )

    texts = [
        "",
        *filter(
            None,
            pq.read_table(f"{odd_fleet}/uploads.parquet")["sensor_csv"].to_pylist(),
        ),
    ]
    files = {f"_{i}.csv": text for i, text in enumerate(texts)}
    for codec, compress in COMPRESSORS.items():
        for name, text in files.items():
            (tmp_path / f"{name}.{codec}").write_bytes(compress(text.encode()))
    expected = read_exports(write_text_files(tmp_path, files))
    assert len(expected[0]) == len(texts) and expected[1]
    assert {
        codec: read_exports(f"{tmp_path}/*.csv.{codec}") for codec in COMPRESSORS
    } == dict.fromkeys(COMPRESSORS, expected)


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_distinguishes_corruption_from_io_errors(codec):
    class FailingStream(io.BytesIO):
        def readinto(self, buffer) -> int:
            raise OSError("The connection is lost")

    compressed = COMPRESSORS[codec](b"\n".join(b"%d" % i for i in range(5000)))
    mid = len(compressed) // 2
    corrupt = (
        compressed[:-9],
        compressed[:mid] + bytes(20) + compressed[mid + 20 :],
        b"Reading Time",
        zipped(b"a", b"b"),
    )
    assert [
        is_intact(io.BytesIO(content), codec) for content in (compressed, *corrupt)
    ] == [True, *[False] * 4]
    with pytest.raises(OSError, match="connection"):
        is_intact(FailingStream(compressed), codec)


@pytest.mark.parametrize("codec", ["gz", "zip"])
def test_reports_corrupt_files_and_ingests_valid_files(spark, tmp_path, codec):
    compressed = COMPRESSORS[codec](make_sensor_csv(complete("01:00", 10)).encode())
    for well, content in {
        "SOUND": compressed,
        "CUT": compressed[:-4],
        "TINY": b"x",
    }.items():
        (tmp_path / f"{well}.csv.{codec}").write_bytes(content)
    readings_df = ingest.export_scan(
        spark, f"{tmp_path}/*.csv.{codec}", output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(readings_df, "well", "amps") == [("SOUND", 10)]
    rejected_df = load_table(spark, f"{tmp_path}/out/rejected_files.parquet")
    assert collect_rows(rejected_df) == [("CUT", "damaged"), ("TINY", "damaged")]


def test_large_compressed_file_is_parsed_by_multiple_tasks(spark, configure, tmp_path):
    configure(RANGE_BYTES, 300_000)
    (tmp_path / "LONG.csv.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(1, 300_001))).encode())
    )
    exports = DiskFiles.read(find_files(spark, f"{tmp_path}/LONG.csv.gz"))
    lines_df = exports.lines_of(exports.files).withColumn("task", spark_partition_id())
    line_no_matches = col("line") == col("line_no").cast("string")
    counts_df = lines_df.agg(
        count_if(line_no_matches), count("*"), count_distinct("task") > 1
    )
    assert tuple(counts_df.first()) == (299_999, 299_999, True)
