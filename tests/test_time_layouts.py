"""Tests for detecting each file's timestamp format by majority vote.

All files are synthetic, including their mixed-format and malformed timestamps.
"""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow as pa
from pyspark.sql.functions import col

from liftwatch.operators.time_layouts import LAYOUTS
from liftwatch.plans import ingest
from liftwatch.sources.files import load_table
from tests.building import at, write_text_files, collect_rows


def parse_in_all_layouts(spark, texts: list[str]) -> dict[str, dict]:
    """Map each string to its parsed timestamps, keyed by the index of each matching format."""
    input_df = spark.createDataFrame(pa.table({"text": texts}))
    parsed_df = input_df.select(
        "text", *(parser(col("text")) for parser in LAYOUTS.values())
    )
    return {
        text: {layout: ts for layout, ts in enumerate(timestamps) if ts}
        for text, *timestamps in parsed_df.collect()
    }


def test_each_format_parses_only_matching_valid_timestamps(spark):
    cases = {
        "2025-03-30 02:30:00": {0: at("02:30")},
        "2025-03-30 02:30:00.5": {0: at("02:30:00.5")},
        "2025-03-30T14:05:00": {1: at("14:05")},
        "2025-03-30T14:05:00.000001": {1: at("14:05:00.000001")},
        "3/30/2025 12:05:09 AM": {2: at("00:05:09")},
        "3/30/2025 12:12:12 PM": {2: at("12:12:12")},
        "03/30/2025 02:30:00 PM": {2: at("14:30")},
        "3/30/2025 2:30": {3: at("02:30")},
        "30/3/2025 23:59": {4: at("23:59")},
        "3/4/2025 0:00": {3: at("2025-03-04"), 4: at("2025-04-03")},
    }
    out_of_range = [
        "2025-02-30 01:00:00",
        "2025-03-30T24:00:00",
        "3/30/2025 13:00:00 PM",
        "3/30/2025 0:10:00 AM",
    ]
    out_of_range += ["29/2/2025 1:00"]
    malformed = ["2025-03-30", "2025-03-30 02:30:00.1234567", "2025-03-30T14:05:00Z"]
    malformed += [" 3/30/2025 2:30", "3/30/25 2:30", ""]
    assert parse_in_all_layouts(spark, [*cases, *out_of_range, *malformed]) == {
        **cases,
        **dict.fromkeys(out_of_range + malformed, {}),
    }


def test_random_timestamps_round_trip_through_every_format(spark):
    rng = random.Random(1)
    formats = (
        "%Y-%m-%d %H:%M:%S.%f",
        "%Y-%m-%dT%H:%M:%S",
        "%m/%d/%Y %I:%M:%S %p",
        "%m/%d/%Y %H:%M",
        "%d/%m/%Y %H:%M",
    )
    timestamps = [
        at("1900-01-01") + timedelta(minutes=rng.randrange(10**8)) for _ in range(300)
    ]
    cases = [
        (layout, ts.strftime(fmt), ts)
        for ts in timestamps
        for layout, fmt in enumerate(formats)
    ]
    parsed = parse_in_all_layouts(spark, [text for _, text, _ in cases])
    assert [parsed[text][layout] for layout, text, _ in cases] == [
        ts for *_, ts in cases
    ]


TIMES = {
    "STRAY": [
        "2025-03-30 01:00:00",
        "2025-03-30T02:30:00",
        "2025-03-30T02:40:00.25",
        "",
    ],
    "DOUBTFUL": ["3/4/2025 1:00", "4/4/2025 1:00"],
    "EITHER": ["4/4/2025 1:00"],
    "DAY-FIRST": ["3/4/2025 1:00", "30/3/2025 1:00"],
    "MONTH-FIRST": ["3/4/2025 1:00", "3/30/2025 1:00"],
    "UNREADABLE": ["never"],
    "UNTIMED": [""],
}


def exports(base_dir) -> str:
    csv_files = {
        f"{well}.csv": "\nU,".join(["UWI,Reading Time", *times])
        for well, times in TIMES.items()
    }
    return write_text_files(base_dir / "exports", csv_files)


def test_selects_majority_format_and_flags_ambiguous_dates(spark, tmp_path):
    parsed_df = ingest.mixed_time_scan(
        spark, exports(tmp_path), output_dir=f"{tmp_path}/out"
    )
    report = load_table(spark, f"{tmp_path}/out/time_layouts.parquet")
    assert collect_rows(
        report, "well", "layout", "n_times", "n_unreadable", "day_first_doubt"
    ) == [
        ("DAY-FIRST", 4, 2, 0, False),
        ("DOUBTFUL", 3, 2, 0, True),
        ("EITHER", 3, 1, 0, False),
        ("MONTH-FIRST", 3, 2, 0, False),
        ("STRAY", 1, 3, 1, False),
        ("UNREADABLE", 0, 1, 1, False),
        ("UNTIMED", None, 0, 0, False),
    ]
    times = {
        (well, line_no): time
        for well, line_no, time in collect_rows(
            parsed_df, "well", "line_no", "reading_time"
        )
    }
    assert [times["STRAY", line_no] for line_no in range(2, 6)] == [
        None,
        at("02:30"),
        at("02:40:00.25"),
        None,
    ]
    assert (times["DAY-FIRST", 2], times["MONTH-FIRST", 2]) == (
        at("2025-04-03 01:00"),
        at("2025-03-04 01:00"),
    )
    assert len(times) == sum(map(len, TIMES.values()))
