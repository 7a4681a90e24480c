"""Tokenizers for Unicode text of any length. Neither applies Unicode normalisation."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# The ten punctuation characters, brackets included, that are removed before counting words.
PUNCTUATION_PATTERN = "([,.!?:;])"
# Unicode whitespace: six control characters plus all separators, the last being the ideographic space (U+3000).
WHITESPACE_CHARS = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)


def trimmed(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def _extract_tokens(
    text: Column | str, remove_pattern: str, token_pattern: str
) -> Column:
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(
        regexp_replace(lowercased, remove_pattern, ""), lit(token_pattern), 0
    )


def simple_tokens(text: Column | str) -> Column:
    """Tokenize for word counts: lowercase, remove ``PUNCTUATION_PATTERN``, split on whitespace and U+001C to U+001F."""
    return _extract_tokens(
        text, f"[{re.escape(PUNCTUATION_PATTERN)}]", r"[^\p{IsWhite_Space}\x1C-\x1F]+"
    )


def profile_tokens(text: Column | str) -> Column:
    """Tokenize for content profiles: lowercase, remove decimal digits, extract runs of letters, numbers and ``_``."""
    return _extract_tokens(text, r"\p{Nd}+", r"[\p{L}\p{N}_]+")
