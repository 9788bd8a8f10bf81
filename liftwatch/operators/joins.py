"""Join a large, potentially skewed table to a table with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)

from liftwatch.settings import BROADCAST_BYTES, SEGMENT_ROWS, get_shuffle_partitions
from liftwatch.sources.storage import materialise

# Only the most frequent keys are salted. Each remaining key holds a negligible share of the rows.
MAX_SALTED_KEYS = 10_000
_BYTES_PER_FIELD = 16
# Bloom filter sizing: keys per 64-bit word, and a cap on the word count so the filter can be broadcast.
_KEYS_PER_WORD, _MAX_WORDS = 6, 1 << 21


def with_well_aggregates(
    rows: DataFrame,
    *aggregates: Column,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add per-well aggregates to each row. Unlike a window function, this avoids repartitioning the rows by well.

    ``arrange`` may shuffle the rows. Broadcastable aggregates are joined afterwards to keep them out of that shuffle.
    """
    table = materialise(rows.groupBy("well").agg(*aggregates))
    if is_broadcastable(table):
        return arrange(rows).join(broadcast(table), "well", "left")
    return arrange(salted_join(rows, table, ["well"], "left"))


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a lookup table if its estimated size allows, otherwise fall back to `salted_join`."""
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether the table's estimated size is within the broadcast threshold.

    The estimate reads only string, binary and nested columns, so Spark prunes the aggregates behind numeric ones.
    """
    return _estimate_size_in_bytes(table) <= BROADCAST_BYTES.of(table.sparkSession)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    hint: str | None = None,
    rows_hint: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the skewed keys of ``rows``.

    Rows of ``table`` with a skewed key are replicated once per salt value; other rows are not replicated.
    ``counts`` holds the row ``count`` for each key. Providing it saves a scan of ``rows``.
    ``hint`` and ``rows_hint`` are join hints for ``table`` and ``rows`` respectively.
    """
    spark, keys = rows.sparkSession, list(keys)
    counts = rows.groupBy(*keys).count() if counts is None else counts
    required_salts = least(
        ceil(col("count") / SEGMENT_ROWS.of(spark)),
        lit(4 * get_shuffle_partitions(spark)),
    )
    skewed_keys = counts.filter(col("count") > SEGMENT_ROWS.of(spark)).select(
        *keys, required_salts.alias("_lanes")
    )
    keys_to_salt = broadcast(
        skewed_keys.orderBy(desc("_lanes"), *keys).limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_lanes", lit(1))
    salted_df = rows.join(keys_to_salt, keys, "left").withColumn(
        "_lane", pmod(_row_hash(rows), n_salts)
    )
    replicated_df = table.join(keys_to_salt, keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), n_salts - 1))
    )
    replicated_df = (
        replicated_df.drop("_lanes").hint(hint)
        if hint
        else replicated_df.drop("_lanes")
    )
    salted_df = (
        salted_df.drop("_lanes").hint(rows_hint)
        if rows_hint
        else salted_df.drop("_lanes")
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter of the table's keys.

    ``rows`` is not shuffled, and rows with the same key go to the same output. Key types must match on both sides.
    """
    n_words = min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = pmod(key_hash, lit(n_words))
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = broadcast(
        materialise(
            table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bloom_filter, may_match, "left_semi"), rows.join(
        bloom_filter, may_match, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], exactly: bool = True
) -> DataFrame:
    """Semi-join ``rows`` to a table of any size, dropping nearly all non-matching rows before any shuffle.

    If ``exactly`` is false, ``rows`` is not shuffled, but all rows of a few false-positive keys may remain.
    """
    table = table.select(*keys)
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), "left_semi")
    candidates, _ = split_by_bloom_filter(rows, table, keys)
    return (
        salted_join(candidates, table, keys, "left_semi", hint="merge")
        if exactly
        else candidates
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, which spreads duplicates and, unlike row position, is stable on retry.

    Spark cannot hash maps or variants, so columns containing them are cast to string first.
    """
    columns = (
        (col(name), "map<" in dtype or "variant" in dtype)
        for name, dtype in rows.dtypes
    )
    hash_inputs = (
        column.cast("string") if needs_cast else column
        for column, needs_cast in columns
    )
    return xxhash64(spark_partition_id(), *hash_inputs)


def _estimate_size_in_bytes(table: DataFrame) -> int:
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    # A nested value takes at most 8 bytes per character of its JSON representation.
    nested_sizes = (
        8 * zeroifnull(octet_length(to_json(name)))
        for name, dtype in table.dtypes
        if "<" in dtype
    )
    row_size = sum(
        [*string_sizes, *nested_sizes],
        lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint"),
    )
    return table.agg(F.sum(row_size)).first()[0] or 0
