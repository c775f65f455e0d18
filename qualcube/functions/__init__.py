"""Column expressions shared by the operators. All are built-in Spark SQL functions (JVM side)."""

from qualcube.functions.text import (
    NULL_WORDS,
    WHITESPACE,
    clean_text,
    digits_only,
    is_missing,
    matches_email,
    null_words,
    strip_ws,
)
from qualcube.functions.temporal import ISO_TIMESTAMP, gap_hours, is_iso_timestamp, parse_iso_timestamp
from qualcube.functions.numeric import DECIMAL, safe_ratio, to_double, within

__all__ = [
    "NULL_WORDS",
    "WHITESPACE",
    "clean_text",
    "digits_only",
    "is_missing",
    "matches_email",
    "null_words",
    "strip_ws",
    "ISO_TIMESTAMP",
    "gap_hours",
    "is_iso_timestamp",
    "parse_iso_timestamp",
    "DECIMAL",
    "safe_ratio",
    "to_double",
    "within",
]
