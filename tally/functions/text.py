"""Text expressions: word splitting, trimming, lengths and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L).  Anything
# else separates words: digits, apostrophes, underscores, hyphens, combining
# marks, emoji and punctuation.
WORD_PATTERN = r"\p{L}+"
# The same idea restricted to ASCII letters and the apostrophe, for corpora
# where contractions should stay whole.
ASCII_WORD_PATTERN = r"[A-Za-z']+"

# Characters U+0000 to U+0020, the set Java's String.trim() removes from both
# ends.  Spark's trim() without a character set only removes spaces.
C0_AND_SPACE = "".join(chr(c) for c in range(0x21))


def trim_c0(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (no regex)."""
    return F.trim(col, F.lit(C0_AND_SPACE))


def is_blank(col: Column) -> Column:
    """True when nothing but characters U+0000 to U+0020 remain."""
    return trim_c0(col) == F.lit("")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")


def words(col: Column, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of a line, in order, empty pieces dropped."""
    return F.regexp_extract_all(col, F.lit(f"({pattern})"), 1)


def full_match(col: Column, pattern: str) -> Column:
    """True when the pattern matches the whole value, not just a substring."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def format_pair(name: Column, value: Column, sep: str = ": ") -> Column:
    """Render ``name: value``; a null prints as ``null``."""
    return F.concat(F.coalesce(name.cast("string"), F.lit("null")), F.lit(sep),
                    F.coalesce(value.cast("string"), F.lit("null")))


def decode_utf8(col: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))
