from __future__ import annotations

import math
from datetime import date

from pyspark.sql.functions import col, length

from liftwatch.functions import cells, numbers, times
from tests.building import at


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert (
        dict(
            zip(
                cases, (row[0] for row in df.select(expression(col("value"))).collect())
            )
        )
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [None, "", "NA", "NaN", "inf", "Infinity", "1e999"]
    invalid += ["1d", "0x10", "1,200", "100.00\xa0", "\t1", "1\n", "."]
    valid = {" 4.5 ": 4.5, "-.5": -0.5, "+3.": 3.0, "1.5E2": 150.0}
    assert_expression_results(
        spark, "string", cells.parse_number, valid | dict.fromkeys(invalid)
    )


def test_clean_number_strips_formatting(spark):
    valid = {
        "920,676\xa0": 920676.0,
        "100 %": 100.0,
        "#DIV/0!": 0.0,
        "-3.5 ": -3.5,
        "1e3": 13.0,
    }
    assert_expression_results(
        spark,
        "string",
        cells.clean_number,
        valid | dict.fromkeys([None, "-", ".", "S/I", "12-15", "1.2.3", "٣"]),
    )


def test_parse_time_accepts_only_supported_formats(spark):
    valid = {
        "2025-03-30 02:30:15": at("02:30:15"),
        "3/30/2025 2:05": at("02:05"),
        "03/30/2025 14:05": at("14:05"),
    }
    out_of_range = [
        "2025-02-29 01:00:00",
        "2025-03-30 24:00:00",
        "2025-03-30 01:00:60",
        "30/3/2025 1:00",
    ]
    malformed = [
        "2025-03-30",
        "2025-03-30T01:00:00",
        "2025-3-30 01:00:00",
        "3/30/25 1:00",
        "3/30/2025 1:00 ",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        cells.parse_time,
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_parse_sheet_date_maps_two_digit_years_to_2000s(spark):
    valid = {
        "7-Mar-25": date(2025, 3, 7),
        "29-FEB-24": date(2024, 2, 29),
        "01-dec-99": date(2099, 12, 1),
    }
    invalid = [
        "29-Feb-25",
        "0-Mar-25",
        "7-Mrz-25",
        "7-March-25",
        "7-Mar-2025",
        " 7-Mar-25",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", cells.parse_sheet_date, valid | dict.fromkeys(invalid)
    )


def test_split_cells_respects_quotes(spark):
    cases = {
        "a,,b": ["a", "", "b"],
        '"a,b","say ""x""","", c ': ["a,b", 'say "x"', "", " c "],
        'a,"b': None,
    }
    assert_expression_results(spark, "string", cells.split_cells, cases)


def test_split_cells_handles_very_long_quoted_cell(spark):
    line = '"' + 'a,""' * 50_000 + '",b'
    assert_expression_results(
        spark,
        "string",
        lambda line: length(cells.split_cells(line)[0]),
        {line: 150_000},
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.finite,
        {-999.25: -999.25, math.nan: None, math.inf: None, -math.inf: None},
    )


def test_tolerance_scales_with_target(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.is_zero,
        {1e-8: True, -1e-8: True, 1.1e-8: False, None: False},
    )
    assert_expression_results(
        spark,
        "double",
        lambda value: numbers.is_close(value, 100, 1e-6),
        {100.0009: True, 100.0011: False},
    )


def test_four_decimals(spark):
    cases = {
        1234.5: "1234.5000",
        0.0: "0.0000",
        -2.00006: "-2.0001",
        1e15: f"{10**15}.0000",
        None: None,
    }
    assert_expression_results(spark, "double", numbers.four_decimals, cases)


def test_timestamp_ntz_functions_ignore_session_dst_gap(spark):
    dst_gap_time = at("02:45:10.999999")
    assert_expression_results(
        spark, "timestamp_ntz", times.time_text, {dst_gap_time: "2025-03-30 02:45:10"}
    )
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda time: times.floor_time(time, times.HALF_HOUR),
        {dst_gap_time: at("02:30")},
    )
    elapsed_micros = {dst_gap_time: 6_310_999_999, at("04:00"): 3 * 3_600_000_000}
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda time: times.micros_between(times.timestamp_ntz_lit(at("01:00")), time),
        elapsed_micros,
    )


def test_pre_epoch_timestamps_are_rounded_down(spark):
    pre_epoch_time = at("1969-12-31 23:59:58.5")
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda time: times.floor_time(time, times.BLOCK),
        {pre_epoch_time: at("1969-12-31 21:00")},
    )
    assert_expression_results(
        spark, "timestamp_ntz", times.epoch_micros, {pre_epoch_time: -1_500_000}
    )
