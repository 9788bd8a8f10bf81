from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from liftwatch.operators.joins import salted_join
from liftwatch.settings import SEGMENT_ROWS
from tests.building import collect_rows


@pytest.mark.parametrize(
    "payload", ["map('id', id)", "struct(map('id', id))", "parse_json(string(id))"]
)
def test_salted_join_handles_skewed_key_with_map_and_variant_columns(
    spark, configure, payload
):
    configure(SEGMENT_ROWS, 2)
    skewed_df = spark.range(9).withColumns(
        {"key": (col("id") > 0).cast("long"), "payload": expr(payload)}
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "10 * id AS value")
    assert collect_rows(salted_join(skewed_df, lookup_df, ["key"]), "id", "value") == [
        (0, 0),
        *((n, 10) for n in range(1, 9)),
    ]


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    for key, value in {
        SEGMENT_ROWS.key: 10,
        "spark.sql.adaptive.enabled": False,
    }.items():
        session.conf.set(key, value)
    skewed_df = session.range(0, 1600, 1, 16).selectExpr("id div 1600 AS key")
    lookup_df = session.range(1).toDF("key")
    partition_counts_df = (
        salted_join(skewed_df, lookup_df, ["key"], hint="merge")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for (size,) in collect_rows(partition_counts_df, "count")]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 800
