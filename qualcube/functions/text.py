"""Text expressions: Unicode-aware stripping, null words, digits and e-mail shape."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that stand for "no value" in landed text files. The match is exact and case-sensitive:
# 'NONE', 'N/A' and ' NULL' are ordinary text.
NULL_WORDS: tuple[str, ...] = ("", "NULL", "null", "NaN", "nan", "None", "none")

# Every character that Python's str.strip() removes: ASCII white space, the information
# separators U+001C..U+001F, NEL, no-break space, the Unicode space separators and the
# line and paragraph separators. Spark's plain trim() only removes U+0020.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Well-formed e-mail: something, '@', something, '.', something, with no '@' or white space.
EMAIL_PATTERN: str = r"(?U)^[^@\s\x1c-\x1f]+@[^@\s\x1c-\x1f]+\.[^@\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    Most values have no surrounding white space, so the character-set trim only runs when the
    first or last character is white space.
    """
    c = _col(c)
    chars = list(WHITESPACE)
    edge = F.substring(c, 1, 1).isin(chars) | F.substring(c, -1, 1).isin(chars)
    return F.when(edge, F.trim(c, F.lit(WHITESPACE))).otherwise(c)


def null_words(c: Column | str, words: Iterable[str] = NULL_WORDS) -> Column:
    """Null a value that equals one of ``words`` exactly; keep everything else unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(words)), c)


def clean_text(c: Column | str, words: Iterable[str] = NULL_WORDS) -> Column:
    """Strip, then null the null words. Inside a wide projection prefer ``strip_ws`` in one
    ``select`` and ``null_words`` in the next, so each value is stripped once."""
    return null_words(strip_ws(c), words)


def is_missing(c: Column | str, words: Iterable[str] = NULL_WORDS) -> Column:
    """True when a raw value is null or, once stripped, one of the null words. Never null."""
    c = _col(c)
    return c.isNull() | strip_ws(c).isin(list(words))


def digits_only(c: Column | str) -> Column:
    """Keep only the decimal digits (any script) of a value, in order."""
    return F.regexp_replace(_col(c), r"(?U)\D", "")


def matches_email(c: Column | str) -> Column:
    """Null-propagating test of the e-mail shape."""
    return _col(c).rlike(EMAIL_PATTERN)
