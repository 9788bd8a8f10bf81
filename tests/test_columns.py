from __future__ import annotations

import pytest

from liftwatch.operators import columns
from liftwatch.operators.statistics import compute_summary_statistics
from tests.building import collect_rows, series


def test_defaults_apply_only_to_missing_columns(spark):
    df = spark.createDataFrame([(None, "x")], "amps int, remark string")
    schema = {"frequency": "double", "amps": "double", "uwi": "string"}
    conformed_df = columns.conform_to_schema(
        df, schema, {"amps": 50.0, "frequency": 60.0}
    )
    assert (conformed_df.dtypes, collect_rows(conformed_df)) == (
        list(schema.items()),
        [(60.0, None, None)],
    )


def test_statistics_include_measures_and_exclude_ids(spark):
    stats = (
        compute_summary_statistics(
            series(spark, "amps", (None, 1.0), (None, 3.0), (None, None))
        )
        .first()
        .asDict()
    )
    assert len(stats) == 8 * 5
    assert [
        stats[f"amps_{name}"] for name in ("count", "mean", "std", "min", "max")
    ] == [2, 2.0, 2**0.5, 1.0, 3.0]
    assert (stats["vibration_count"], stats["vibration_mean"]) == (0, None)


def test_statistics_reject_unknown_grouping_column(spark):
    with pytest.raises(ValueError, match="no column field"):
        compute_summary_statistics(series(spark, "amps"), "field")
