"""Fingerprints and token estimates of prompt text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are not whitespace, where
# whitespace is a Unicode separator (category Z, which holds the no-break
# space), a tab, line feed, vertical tab, form feed, carriage return,
# U+001C to U+001F or U+0085.
WORD_PATTERN = r"[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prompt_fingerprint(text) -> Column:
    """First 16 lowercase hex digits of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(_col(text), 256), 1, 16)


def count_words(text) -> Column:
    """Number of whitespace-separated words; 0 for empty text, null for null."""
    return F.regexp_count(_col(text), F.lit(WORD_PATTERN)).cast("bigint")


def estimate_tokens(text) -> Column:
    """Word count times 1.3, truncated (0, 1, 4, 10 words give 0, 1, 5, 13).

    Computed as floor(words * 13 / 10): words * 13 is an exact integer and a
    quotient that is not whole sits at least 0.1 away from the next integer,
    so the floor never suffers from binary rounding.
    """
    return F.floor(count_words(text) * 13 / 10).cast("bigint")
