"""The pages, URLs and corrupt archives in these tests are synthetic."""

from __future__ import annotations

import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftwatch.llm.warc import (
    ArchiveConfig,
    fetch_records,
    read_warc,
    resolve_revisits,
    write_warc,
)
from liftwatch.settings import BROADCAST_BYTES, SEGMENT_ROWS
from tests.building import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, random_text

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 3, 30, 12, tzinfo=UTC)


def site(n_pages: int) -> list[tuple]:
    rng = random.Random(1)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in random_text(rng, 30).split()
    )
    return [
        (
            n,
            f"http://example.com/{n}",
            f"<html><ul>{menu}</ul><p>{random_text(rng, 40)}</p>",
        )
        for n in range(n_pages)
    ]


@pytest.mark.parametrize("way", ["broadcast", "salted"])
def test_pages_round_trip_and_revisit_records_refer_to_last_duplicate(
    spark, configure, tmp_path, way
):
    if way == "salted":
        configure(BROADCAST_BYTES, -1)
        configure(SEGMENT_ROWS, 20)
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    edge_cases = [
        *EDGE_CASE_TEXTS,
        small_html,
        small_html,
        warc_like_html,
        "long " * 600_000,
    ]
    rows = [
        *site(150),
        *(
            (n, "http://example.com/", html)
            for n, html in enumerate([large_html] * 90 + edge_cases, start=200)
        ),
    ]
    rows += [
        (289, "http://example.com/", large_html),
        (None, "http://example.com/", large_html),
    ]
    pages = create_df(spark, SCHEMA, rows).withColumns(
        {name: lit(7) for name in ("payload", "digest", "original")}
    )
    index = write_warc(
        pages,
        str(tmp_path),
        packing=ArchiveConfig(archive_bytes=9000, sample_bytes=30_000),
    )

    def build_expected_record(page_id: int | None, url: str, html: str | None) -> tuple:
        record_type, refers_to = (
            ("revisit", 289) if page_id in range(200, 289) else ("response", None)
        )
        return page_id, url, record_type, (html or "").encode(), refers_to

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    assert collect_rows(resolve_revisits(read_warc(spark, str(tmp_path)))) == [
        build_expected_record(*row) for row in rows
    ]
    assert collect_rows(fetch_records(index)) == collect_rows(
        read_warc(spark, str(tmp_path))
    )
    assert list(tmp_path.glob("part-*-001.warc.zst"))


def test_archive_embeds_zstd_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    pages = site(300)
    index = write_warc(
        create_df(spark, SCHEMA, pages).coalesce(1),
        f"{tmp_path}/a #1 [50%]",
        captured_at=NOON,
    )
    [(archive, offset, length)] = collect_rows(
        index.filter("page_id = 7"), "archive", "offset", "length"
    )
    content = Path(archive.removeprefix("file:")).read_bytes()
    magic, size = struct.unpack("<II", content[:8])
    assert (magic, 8 + size + index.agg(F.sum("length")).first()[0]) == (
        0x184D2A5D,
        len(content),
    )

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    record_frame = content[offset : offset + length]
    assert (
        zstandard.get_frame_parameters(record_frame).dict_id
        == dictionary.dict_id()
        != 0
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(record_frame)
    assert (
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-03-30T12:00:00Z" in record
    )
    assert record.endswith(f"\r\n\r\n{pages[7][2]}\r\n\r\n".encode())
    assert length < len(zstandard.compress(record)) / 2
    assert read_warc(spark, f"{tmp_path}/a #1 [50%]").count() == 300


def test_task_writes_identical_bytes_regardless_of_input_order(spark, tmp_path):
    def write_and_read_bytes(name: str, pages: list[tuple]) -> dict:
        write_warc(
            create_df(spark, SCHEMA, pages).coalesce(1),
            f"{tmp_path}/{name}",
            captured_at=NOON,
        )
        return {
            file.name: file.read_bytes() for file in tmp_path.glob(f"{name}/part-*")
        }

    assert (
        write_and_read_bytes("first", site(50))
        == write_and_read_bytes("again", site(50)[::-1])
        != {}
    )
    with pytest.raises(FileExistsError):
        write_and_read_bytes("first", site(1))


def test_sanitizes_null_and_unsafe_urls(spark, tmp_path):
    write_warc(
        create_df(
            spark, SCHEMA, [(1, None, None), (2, "http://é/a b%20\r\nPage-ID: 9", "")]
        ),
        str(tmp_path),
    )
    urls = [(1, "about:blank"), (2, "http://%C3%A9/a%20b%20%0D%0APage-ID:%209")]
    assert collect_rows(read_warc(spark, str(tmp_path)), "page_id", "url") == urls


def test_reads_third_party_archives_and_detects_corruption(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    content = compress(record[:20]) + compress(record[20:])
    (tmp_path / "other.warc.zst").write_bytes(content)
    assert collect_rows(read_warc(spark, str(tmp_path)), "record_type", "payload") == [
        ("resource", b"hi")
    ]
    for corrupted in (
        content + content[:12],
        content[:-1] + bytes([content[-1] ^ 1]),
        compress(record[:-5]),
    ):
        (tmp_path / "other.warc.zst").write_bytes(corrupted)
        with pytest.raises(PythonException, match="cut short|checksum"):
            read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert write_warc(create_df(spark, SCHEMA, []), str(tmp_path)).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0
