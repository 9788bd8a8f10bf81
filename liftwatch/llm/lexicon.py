"""Weighted lexicon matching with an Aho-Corasick automaton, on text normalised to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftwatch.llm.words import TokenizedTexts, to_list

# Maps Cyrillic, Greek and Turkish homoglyphs to Latin letters, and removes invisible characters and combining
# marks. Accents are preserved, since NFKC has already composed them with their base letters.
_HOMOGLYPHS = {
    **str.maketrans("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    **str.maketrans("асԁеһіјкӏморԛѕтԝху", "acdehijklmopqstwxy"),
    **str.maketrans("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    **str.maketrans("αεικορτυνχ", "aeikoptuvx"),
    **str.maketrans("İı|", "Ii!"),
    **dict.fromkeys(
        (
            0x00AD,
            0x200B,
            0x200C,
            0x200D,
            0x2060,
            0xFEFF,
            *range(0x0300, 0x0370),
            *range(0x20D0, 0x2100),
        )
    ),
}
# Maps leetspeak digits and symbols to letters.
_LEET_SUBSTITUTIONS = str.maketrans("0345789@$", "oeastbgas")
# Matches digits after a letter, and digits or symbols before one. Standalone numbers are left unchanged.
_LEET_NEXT_TO_LETTER = re.compile(
    r"[\d@$](?<![\d@$].)[\d@$]*+(?=!*+[^\W\d_])|\d(?:(?<=[^\W\d_].)|(?<=[^\W\d_]!.))\d*"
)
_TRAILING_EXCLAMATIONS = re.compile(r"!(?<!!!)!*+(?![^\W_])")
# Characters with several possible substitutions. Normalisation keeps them; the automaton treats all of these as equal.
AMBIGUOUS_CHARS = {"1": "il", "!": "il "}
_AMBIGUOUS_CHAR_MASK = bytes.maketrans(b"1!il", b"    ")
# Smoothing added to each text's word count, so that a single match doesn't inflate the score of a very short text.
LENGTH_PRIOR = 30


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalise texts to lowercase words of letters, digits and inner exclamation marks, each followed by one space."""
    tokens = TokenizedTexts.of(texts)
    normalized = (
        unicodedata.normalize("NFKC", "\n".join(to_list(tokens.vocabulary)))
        .translate(_HOMOGLYPHS)
        .lower()
    )
    normalized = _TRAILING_EXCLAMATIONS.sub(
        " ",
        _LEET_NEXT_TO_LETTER.sub(
            lambda m: m[0].translate(_LEET_SUBSTITUTIONS), normalized
        ),
    )
    entries = pa.array((normalized.replace("\n", " \n") + " ").split("\n"))
    return tokens.joined(
        pc.ascii_ltrim_whitespace(
            pc.replace_substring_regex(entries, r"[^\pL\pM\pN!]+", " ")
        )
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term that ends in ``*`` is a stem, and matches any suffix.

    Matches inside one of the ``exceptions`` are ignored, and only the longest match starting at each word
    is kept. A text's *density* is the total weight of its matches divided by the sum of its word count and
    `LENGTH_PRIOR`. Its score is the logistic function of ``intercept + slope * sqrt(density)``.
    """

    terms: Mapping[str, float]
    exceptions: Collection[str] = ()
    intercept: float = -5.0
    slope: float = 50.0

    def matches(self, normalized_text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for the longest match at each word, ignoring matches inside exceptions."""
        matches_by_start, exception_end = {}, -1
        for start, is_term, end, term in sorted(self._hits(f" {normalized_text}")):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matches_by_start[start] = (start, end, term)
        return list(matches_by_start.values())

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the density of each text, and its distinct matched terms in order of appearance."""
        normalized = normalize_texts(texts)
        terms_per_text = [
            [term for _, _, term in self.matches(text)] for text in to_list(normalized)
        ]
        weights = np.array(
            [sum(map(self.terms.get, terms)) for terms in terms_per_text], float
        )
        lengths = pc.count_substring(normalized, " ").to_numpy() + LENGTH_PRIOR
        return weights / lengths, [
            list(dict.fromkeys(terms)) for terms in terms_per_text
        ]

    def scores(self, densities: np.ndarray) -> np.ndarray:
        return logistic(self.intercept + self.slope * np.sqrt(np.maximum(densities, 0)))

    def _hits(self, text: str) -> Iterator[tuple[int, bool, int, str]]:
        """Find all spellings of each phrase with one masked pattern, then verify each hit character by character."""
        for end, entries in (
            self._automaton.iter(_mask_ambiguous_chars(text)) if self._automaton else ()
        ):
            for pattern, is_term, phrase in entries:
                start = end + 1 - len(pattern)
                pairs = zip(pattern, text[start : end + 1])
                if text.startswith(pattern, start) or all(
                    expected in char + AMBIGUOUS_CHARS.get(char, "")
                    for expected, char in pairs
                ):
                    yield start, is_term, end, phrase

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton. Leading and trailing spaces (leading only for stems) enforce word boundaries."""
        automaton = ahocorasick.Automaton()
        entries_by_pattern = defaultdict(list)
        for is_term, phrases in (
            (True, list(self.terms)),
            (False, list(self.exceptions)),
        ):
            for phrase, normalized in zip(
                phrases, to_list(normalize_texts(pa.array(phrases, pa.string())))
            ):
                pattern = (
                    f" {normalized.rstrip() if phrase.endswith('*') else normalized}"
                )
                if normalized:
                    entries_by_pattern[_mask_ambiguous_chars(pattern)].append(
                        (pattern, is_term, phrase)
                    )
        for masked_pattern, entries in entries_by_pattern.items():
            automaton.add_word(masked_pattern, entries)
        automaton.make_automaton()
        return automaton


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _mask_ambiguous_chars(text: str) -> str:
    return text.encode().translate(_AMBIGUOUS_CHAR_MASK).decode()
