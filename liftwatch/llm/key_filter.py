"""Selective joins of wide rows to a large table, using a Bloom filter to avoid shuffling unmatched rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from liftwatch.llm.tables import materialize
from liftwatch.operators.joins import is_broadcastable, salted_join

# Each key sets 5 bits in one 64-bit word. At 4 keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY, _KEYS_PER_WORD = 5, 4
# At 16 bytes per row, this caps the broadcast filter at 32 MiB.
MAX_WORDS = 1 << 21
_KEEPS_UNMATCHED = {"left": True, "left_anti": True, "inner": False, "left_semi": False}


def bloom_filtered_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    counts: DataFrame | None = None,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Run a left, inner, semi or anti join: broadcast ``table`` if its measured size allows, else use a Bloom filter.

    Rows that have a null key or are rejected by the filter are not shuffled. The rest go through `salted_join`,
    which receives ``counts``. On this path, left and anti joins scan ``df`` twice. With far more keys than
    ``max_words``, the false positive rate approaches 100%, which increases shuffle but never changes the result.
    """
    if how not in _KEEPS_UNMATCHED:
        raise ValueError(
            f"Unknown kind of join {how!r}; choose from {', '.join(_KEEPS_UNMATCHED)}"
        )
    if is_broadcastable(table):
        return df.join(broadcast(table), key, how)
    n_words = min(table.count() // _KEYS_PER_WORD + 1, max_words)
    # Cast the join key to a common type, since equal values of different types can hash differently.
    key_hash = xxhash64(
        col(key).cast(df.select(key).union(table.select(key)).schema[0].dataType)
    )
    word_index = pmod(key_hash, lit(n_words))
    mask = _bloom_bit_mask(xxhash64(key_hash))
    bloom_filter = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (
        isnotnull(key)
        & (word_index == col("_word"))
        & (col("_bits").bitwiseAND(mask) == mask)
    )
    candidates, unmatched = (
        df.join(broadcast(bloom_filter), may_match, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined = salted_join(candidates, table, [key], how, counts)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if _KEEPS_UNMATCHED[how]
        else joined
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit mask, using successive 6-bit chunks of its hash as bit positions."""
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
