"""Strict JSON parsing with exact numbers, using built-in Spark functions.

Spark's parser ignores anything after the first value, and reads long numbers and exponent notation as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    greatest,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    rtrim,
    transform,
    try_parse_json,
    when,
)

# Maximum digits a variant can store for a canonical number (a plain decimal without redundant zeros).
MAX_DIGITS = 38

_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'
_BACKSLASH_OR_SURROGATE_PAIR = r"(?i)\\\\|\\ud[89ab]..\\ud[c-f].."
_SURROGATE = r"(?i)\\ud[89a-f]"


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, with no duplicate keys or unpaired surrogates.

    The text is parsed inside both an array and an object: trailing content could close one wrapper, but never both.
    """
    in_array, in_object = (
        try_parse_json(format_string(wrapper, text)) for wrapper in ("[%s]", '{"":%s}')
    )
    has_lone_surrogate = regexp_replace(text, _BACKSLASH_OR_SURROGATE_PAIR, "").rlike(
        _SURROGATE
    )
    return (
        text.isNotNull()
        & in_array.isNotNull()
        & in_object.isNotNull()
        & ~has_lone_surrogate
    )


def parse_canonical_json(text: Column) -> Column:
    """Parse text that passes `is_json` into a variant with canonical JSON, or null if a number has too many digits."""
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    normalized = transform(
        tokens,
        lambda token: when(token.rlike(r"^[\d-]"), _to_plain_decimal(token)).otherwise(
            token
        ),
    )
    return try_parse_json(array_join(normalized, "", null_replacement="?"))


def _to_plain_decimal(number: Column) -> Column:
    integer, fraction, exponent = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    significand = ltrim(concat(integer, fraction), lit("0"))
    digits = rtrim(significand, lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    n_int_digits = length(significand) - length(fraction) + shift
    scale = length(digits) - n_int_digits

    padded = concat(
        repeat(lit("0"), 1 - n_int_digits), digits, repeat(lit("0"), -scale)
    )
    unsigned = concat_ws(
        ".", left(padded, greatest(n_int_digits, lit(1))), right(padded, scale)
    )
    signed = concat(regexp_extract(number, "^-?", 0), rtrim(unsigned, lit(".")))
    in_range = shift.isNotNull() & (
        greatest(n_int_digits, scale, length(digits)) <= MAX_DIGITS
    )
    return when(digits == "", "0").when(in_range, signed)
