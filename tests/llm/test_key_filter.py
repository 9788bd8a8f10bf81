from __future__ import annotations

import pytest

from liftwatch.llm import key_filter
from liftwatch.settings import BROADCAST_BYTES
from tests.building import collect_rows


@pytest.mark.parametrize(
    ("max_words", "shuffled"),
    [(key_filter.MAX_WORDS, range(1000, 1200)), (1, [20_000])],
)
def test_unmatched_rows_skip_shuffle_unless_bloom_filter_is_saturated(
    spark, configure, monkeypatch, max_words, shuffled
):
    def spy_join(df, *args, join=key_filter.salted_join):
        shuffled_counts.append(df.count())
        return join(df, *args)

    shuffled_counts = []
    configure(BROADCAST_BYTES, -1)
    monkeypatch.setattr(key_filter, "salted_join", spy_join)
    df = spark.range(21_000).selectExpr("id", "if(id < 20000, string(id), null) AS key")
    lookup_df = spark.range(0, 30_000, 20).selectExpr(
        "string(id) AS key", "-id AS value"
    )
    joined = key_filter.bloom_filtered_join(df, lookup_df, "key", max_words=max_words)
    assert collect_rows(joined, "id", "value") == [
        (n, None if n % 20 or n >= 20_000 else -n) for n in range(21_000)
    ]
    assert shuffled_counts[0] in shuffled


def test_empty_lookup_table_matches_nothing(spark, configure):
    configure(BROADCAST_BYTES, -1)
    lookup_df = spark.range(0).selectExpr("id", "id AS value")
    assert collect_rows(
        key_filter.bloom_filtered_join(spark.range(2), lookup_df, "id")
    ) == [(0, None), (1, None)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_supported_join_types_match_builtin_join(spark, configure, how):
    """Cover mismatched key types, a hot key, null keys and false positives from an undersized Bloom filter."""
    configure(BROADCAST_BYTES, -1)
    df = spark.range(900).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 10 WHEN 1 THEN id END) AS key"
    )
    lookup_df = spark.range(0, 2000, 10).selectExpr(
        "nullif(id, 20) AS key", "-id AS value"
    )
    actual = key_filter.bloom_filtered_join(df, lookup_df, "key", how, max_words=10)
    expected = df.join(lookup_df, "key", how)
    assert (actual.columns, collect_rows(actual)) == (
        expected.columns,
        collect_rows(expected),
    )


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="Unknown kind"):
        key_filter.bloom_filtered_join(spark.range(1), spark.range(1), "id", "full")
