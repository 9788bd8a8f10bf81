"""Tests for timestamp parsing across formats. All files, including the invalid timestamps, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pytest

from liftwatch.operators.date_orders import DAY_FIRST, MONTH_FIRST, parse_times
from liftwatch.plans import ingest, stages
from liftwatch.sources.files import load_table
from tests.building import at, write_text_files, collect_rows


def parse_timestamps(
    spark, texts: list[str | None], order: str
) -> dict[str | None, datetime | None]:
    return dict(
        collect_rows(
            parse_times(
                spark.createDataFrame(pa.table({"time_text": texts})), [], order
            )
        )
    )


@pytest.mark.parametrize("order", [MONTH_FIRST, DAY_FIRST])
def test_parsing_matches_strptime_for_random_timestamps(spark, order):
    leading_fields = ["%m", "%d"] if order == MONTH_FIRST else ["%d", "%m"]
    date_formats = [
        sep.join([*leading_fields, year]) for sep in "/-." for year in ("%Y", "%y")
    ]
    date_formats += [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y%m%d",
        "%Y-%b-%d",
        "%d-%b-%y",
        "%d %B %Y",
        "%B %d, %Y",
        "%b. %d %Y",
    ]
    time_formats = [
        "",
        " %H:%M",
        " %H:%M:%S",
        "T%H:%M:%S.%f",
        " %H:%M:%S,%f",
        ", %I:%M %p",
        " %I:%M:%S%p",
        "T%H:%M:%SZ",
    ]
    rng, expected = random.Random(1), {}
    for fmt in map("".join, product(date_formats, time_formats * 20)):
        text = (
            at("1950-01-01") + timedelta(microseconds=rng.randrange(4 * 10**15))
        ).strftime(fmt)
        expected[text] = datetime.strptime(text, fmt)
    assert parse_timestamps(spark, list(expected), order) == expected


def test_parses_unusual_formats_and_returns_null_for_invalid_timestamps(spark):
    valid_cases = {
        " 3/30/2025 2:30 ": at("02:30"),
        "3/30/25 12:05 am": at("00:05"),
        "3/30/25 12:05 PM": at("12:05"),
        "20250330T023000": at("02:30"),
        "20250330023001": at("02:30:01"),
        "2025-03-30T02:30:00.123456789+07:00": at("02:30:00.123456"),
        "1 Sept 69": at("1969-09-01"),
        "june 1, 68": at("2068-06-01"),
    }
    out_of_range = [
        "2025-02-30",
        "30/3/2025",
        "0000-01-01",
        "3/30/2025 24:00",
        "3/30/2025 1:60",
        "3/30/2025 13:00 PM",
    ]
    malformed = [
        "3/4/5",
        "3/4/205",
        "1 Mai 2025",
        "May May 2025",
        "2025-03-2025",
        "14:05",
        "45746.5",
        "no sync",
        "",
    ]
    null_cases = dict.fromkeys([*out_of_range, *malformed, None])
    assert parse_timestamps(spark, [*valid_cases, *null_cases], MONTH_FIRST) == {
        **valid_cases,
        **null_cases,
    }


TIMES = {
    "A-DAY": ["03.04.2025 01:00", "03.04.2025 02:00"],
    "DAY-FIRST": ["3/4/2025 1:00:00 PM", "3/4/2025 2:00:00 PM", "30/3/2025 1:00:00 AM"],
    "NAMED": ["3-Apr-25 01:00", "2025-04-04 01:00"],
    "SHEET": ["3/30/2025 23:30", "3/31/2025", "never", ""],
    "THREE-DAYS": ["3/4/25 1:00", "4/4/25 1:00", "5/4/25 1:00"],
    "UNTIMED": [""],
}


def exports(folder) -> str:
    texts = {
        f"{well}.csv": "\nU,".join(["UWI,Reading Time", *times])
        for well, times in TIMES.items()
    }
    return write_text_files(folder / "exports", texts)


def test_infers_date_order_by_parse_count_then_shortest_time_span(spark, tmp_path):
    readings_df = ingest.export_scan(
        spark, exports(tmp_path), date_order="vote", output_dir=f"{tmp_path}/out"
    )
    assert collect_rows(load_table(spark, f"{tmp_path}/out/date_orders.parquet")) == [
        ("A-DAY", False, True, 2, 0, at("2025-03-04 01:00"), at("2025-03-04 02:00")),
        ("DAY-FIRST", True, False, 3, 0, at("01:00"), at("2025-04-03 14:00")),
        ("NAMED", False, False, 2, 0, at("2025-04-03 01:00"), at("2025-04-04 01:00")),
        ("SHEET", False, False, 3, 1, at("23:30"), at("2025-03-31")),
        (
            "THREE-DAYS",
            True,
            True,
            3,
            0,
            at("2025-04-03 01:00"),
            at("2025-04-05 01:00"),
        ),
        ("UNTIMED", False, False, 0, 0, None, None),
    ]
    times = {
        (well, line_no): time
        for well, line_no, time in collect_rows(
            readings_df, "well", "line_no", "reading_time"
        )
    }
    assert [times["SHEET", line_no] for line_no in range(2, 6)] == [
        at("23:30"),
        at("2025-03-31"),
        None,
        None,
    ]
    assert (times["A-DAY", 2], times["THREE-DAYS", 2]) == (
        at("2025-03-04 01:00"),
        at("2025-04-03 01:00"),
    )
    assert len(times) == sum(map(len, TIMES.values()))
