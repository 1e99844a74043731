"""Text functions on Spark regular expressions (Java regex, evaluated in the JVM)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_SPACE_RUN = r"(?U)\S+"  # whitespace in the Unicode sense (tabs, no-break spaces ...)
LETTER_RUN = r"\p{L}+"
WORD_RUN = r"[\p{L}\p{N}]+"  # letters or digits, any script
VOWEL_RUN = r"[aeiouyAEIOUY]+"
SENTENCE_MARK_RUN = r"[.!?]+"
HEADING_LINE = r"(?dm)^#{1,6} "  # lines split on \n only


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def count_matches(text, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern``; 0 for null text."""
    return F.coalesce(F.regexp_count(_c(text), F.lit(pattern)), F.lit(0)).cast("int")


def extract_all(text, pattern: str) -> Column:
    """All matches of ``pattern`` as an array (empty for null text)."""
    return F.coalesce(F.regexp_extract_all(_c(text), F.lit(f"({pattern})"), 1), F.array().cast("array<string>"))


def word_tokens(text) -> Column:
    """Maximal runs of letters or digits, lower-cased."""
    return F.transform(extract_all(text, WORD_RUN), lambda t: F.lower(t))


def space_tokens(text) -> Column:
    """Maximal runs of non-whitespace, lower-cased."""
    return F.transform(extract_all(text, NON_SPACE_RUN), lambda t: F.lower(t))


def ngrams(tokens: Column, n: int) -> Column:
    """Runs of ``n`` consecutive tokens joined by a space (empty if fewer tokens).

    Built from ``n`` shifted slices zipped together, so the token array is read once
    per slice rather than once per position.
    """
    width = F.greatest(F.size(tokens) - n + 1, F.lit(0))
    out = F.slice(tokens, 1, width)
    for k in range(1, n):
        out = F.zip_with(out, F.slice(tokens, k + 1, width), lambda a, b: F.concat(a, F.lit(" "), b))
    return out


def safe_ngrams(tokens: Column, n: int) -> Column:
    return F.when(F.size(tokens) >= n, ngrams(tokens, n)).otherwise(F.array().cast("array<string>"))


def md5_bucket(text, modulus: int) -> Column:
    """(integer value of the first 8 hex digits of MD5(text)) mod ``modulus``."""
    return F.pmod(F.conv(F.substring(F.md5(_c(text)), 1, 8), 16, 10).cast("long"), F.lit(modulus)).cast("int")
