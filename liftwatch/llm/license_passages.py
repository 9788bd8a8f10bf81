"""Extract and tokenize the passages of a file that may state its licence, using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from liftwatch.llm.license_templates import TAG, TITLE, WORDING

_LICENSE_KEYWORD = r"(?i)licen[sc]e|public domain|permi(ssion|tted)|under (the )?(terms|gnu|[al]?gpl|mpl|mit\b|apache|cc)"
# File header comments: C, HTML and Python block comments, and the common line comment styles.
_COMMENT = r'/\*.*?\*/|<!--.*?-->|""".*?"""|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++'
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*+([^\n]*)"
# An SPDX exception only adds permissions, so it is stripped from the tag before matching.
_SPDX_EXCEPTION = r"\sWITH\s++[\w.-]++"
_TITLE = r"(?s)\A\s*+(.*?)(\n\s*\n|\z)"
# A declaration is the text after this prefix, up to the end of the sentence, a parenthesis or a subordinate clause.
_DECLARATION_PREFIX = (
    r"(?im)(?:\blicen[sc]e(?:d|s this file\W++to you)\W++under|^[^\w\n]*+licen[sc]e:"
    r"|\b(?:(?:released|distributed|available|published|provided|it)\W++under|governed\W++by|subject\W++to)"
    r"(?=[^.]{0,120}(?:licen[sc]e|gpl|\b(?:cc0?|mpl|mit|bsd|apache)\b)))"
    r"\W++(?:the\W++terms\W++of\W++)?(?:(?:the|an?)\W++)?"
)
_DECLARATION = (
    _DECLARATION_PREFIX
    + r"((?s:.){1,240}?)(?=(?<!\bv)\.(?!\w)|\n\W*?\n|\((?!at)|\b(?:see|which|that|https?)\b|\z)"
)
_DECLARATION_LINE = _DECLARATION_PREFIX + r"([^\n(]{1,240})"
_LICENSE_MENTION_LINE = r"(?im)^[^\n]{0,80}licen[sc]e[^\n]{0,80}$"
# A reference to a separate licence file, such as "see LICENSE".
_LICENSE_FILE_REFERENCE = (
    r"(?i:\b(?:see|in)\b(?:\W++\w++){0,3}?)\W++(?:LICEN[SC]E|COPYING)\b"
)

# Maps spelling variants to a canonical form. Also strips copyright notices and shortens versions like 2.0 to 2.
_NORMALIZATION_RULES = {
    r"copyright\W{1,4}(c\W{1,3})?\d{4}[^\n]{0,100}(?=\n|$)|all rights reserved": " ",
    r"(?<=\d)\.0\b": "",
    r"(?<=\d)\+": " or later",
    r"(?<=\b|gpl)v\.?\s*(?=\d)": " version ",
    "licence": "license",
    r"non\W?commercial": "noncommercial",
    r"no\W?deriv(s|atives)": "noderivatives",
    r"share\W?alike": "sharealike",
}


def extract_passages(text: Column, is_license_file: Column) -> Column:
    """Return an array of candidate passages, each with its ``kind``, ``text`` and ``extent`` (the length it covers).

    SPDX tags, declarations and header comments (both combined and individually) are extracted from every file.
    Licence files also yield their title and full text, and other files their short lines mentioning a licence.
    """

    def to_passages(kind: str, texts: Column) -> Column:
        def to_struct(passage_text: Column) -> Column:
            extent = length(text) - 1 if kind == TITLE else length(passage_text)
            return struct(
                lit(kind).alias("kind"),
                passage_text.alias("text"),
                extent.alias("extent"),
            )

        return transform(array_distinct(texts), to_struct)

    header = regexp_extract(text, rf"(?s)\A(?:\s*+(?:{_COMMENT}))++", 0)
    body_texts = when(is_license_file, array(text)).otherwise(
        _extract_all(text, _LICENSE_MENTION_LINE, 0)
    )
    blocks = F.filter(
        concat(array(header), _extract_all(header, f"(?s){_COMMENT}", 0), body_texts),
        lambda b: b.rlike(_LICENSE_KEYWORD),
    )
    wordings = concat(
        blocks, _extract_all(text, _DECLARATION), _extract_all(text, _DECLARATION_LINE)
    )
    titles = when(is_license_file, _extract_all(text, _TITLE)).otherwise(array())
    tags = transform(
        _extract_all(text, _SPDX_TAG),
        lambda tag: regexp_replace(tag, _SPDX_EXCEPTION, ""),
    )
    passages = concat(
        to_passages(TAG, tags),
        to_passages(TITLE, titles),
        to_passages(WORDING, wordings),
    )
    return when(text.rlike(_LICENSE_KEYWORD), passages).otherwise(array())


def declares_own_license(text: Column) -> Column:
    """Return whether a file declares its own licence, rather than just referring to a licence file."""
    return text.rlike(_SPDX_TAG) | (
        text.rlike(_DECLARATION_PREFIX) & ~text.rlike(_LICENSE_FILE_REFERENCE)
    )


def reserves_rights(text: Column) -> Column:
    """Return whether a file contains "all rights reserved" and no licence declaration."""
    return text.rlike("(?i)all rights reserved") & ~text.rlike(_DECLARATION_PREFIX)


def extract_words(text: Column) -> Column:
    normalized = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return _extract_all(normalized, r"\p{L}+|\d+(?:\.\d+)?", 0)


def _extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(text, lit(pattern), group)
