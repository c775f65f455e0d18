"""Row-preserving cleaning and derivation. A bad value becomes null; no row is dropped here."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from qualcube.functions.numeric import to_double, within
from qualcube.functions.temporal import gap_hours, parse_iso_timestamp
from qualcube.functions.text import NULL_WORDS, clean_text, digits_only, matches_email, strip_ws


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names and turn each space into '_'. Raises on a collision."""
    names = [n.strip().lower().replace(" ", "_") for n in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_text_columns(
    df: DataFrame, cols: Iterable[str] | None = None, words: Iterable[str] = NULL_WORDS
) -> DataFrame:
    """Strip every text column (Unicode white space), then null the null words."""
    cols = string_columns(df) if cols is None else list(cols)
    words = list(words)
    return df.withColumns({c: clean_text(c, words) for c in cols})


def fold_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.lower(c) for c in cols})


def recode_expr(c: Column, mapping: Mapping[str, str]) -> Column:
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacements, e.g. a known typo."""
    return df.withColumn(col, recode_expr(F.col(col), mapping))


def parse_timestamps(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Parse text instants; ``cols`` maps each source column to its output column."""
    return df.withColumns({out: parse_iso_timestamp(src) for src, out in cols.items()})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text to double; unparsable, NaN or infinite becomes null."""
    return df.withColumns({c: to_double(c) for c in cols})


def null_outside(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.withColumn(col, within(col, lo, hi))


def null_outside_box(
    df: DataFrame, lat: str, lon: str, box: tuple[float, float, float, float]
) -> DataFrame:
    """Null each coordinate outside (lat_lo, lat_hi, lon_lo, lon_hi), independently."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return df.withColumns({lat: within(lat, lat_lo, lat_hi), lon: within(lon, lon_lo, lon_hi)})


def email_or_null(c: Column) -> Column:
    return F.when(matches_email(c), c)


def phone_or_null(
    c: Column, min_len: int | None = None, max_len: int | None = None, strip_prefix: str | None = None
) -> Column:
    """Digits of a phone, null unless their count is within [min_len, max_len].

    With ``strip_prefix``, a digit string starting with that country code and longer than
    ``max_len`` loses the prefix first.
    """
    d = digits_only(F.coalesce(c, F.lit("")))
    if strip_prefix:
        longer = d.startswith(strip_prefix) & (F.length(d) > F.lit(max_len or 0))
        d = F.when(longer, F.substring(d, len(strip_prefix) + 1, 1 << 30)).otherwise(d)
    n = F.length(d)
    ok = F.lit(True)
    if min_len is not None:
        ok = ok & (n >= min_len)
    if max_len is not None:
        ok = ok & (n <= max_len)
    return F.when(ok, d)


def clean_emails(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, email_or_null(F.col(col)))


def clean_phones(
    df: DataFrame, col: str, min_len: int | None = None, max_len: int | None = None,
    strip_prefix: str | None = None,
) -> DataFrame:
    return df.withColumn(col, phone_or_null(F.col(col), min_len, max_len, strip_prefix))


def backfill_duration_expr(duration: Column, start: Column, end: Column, null_inverted: bool = True) -> Column:
    """Duration in hours: null when ``end < start``, else the given value or, when missing,
    the exact gap; a negative result is null."""
    filled = F.coalesce(duration, gap_hours(start, end))
    if null_inverted:
        filled = F.when(~F.coalesce(end < start, F.lit(False)), filled)
    return F.when(filled >= 0, filled)


def fill_unknown(
    df: DataFrame, cols: Iterable[str], label: str, unknown: Sequence[str] = ("", "nan", "none")
) -> DataFrame:
    """Strip and lower-case, then replace null and the ``unknown`` words by ``label``."""
    out = {}
    for c in cols:
        v = F.lower(strip_ws(c))
        out[c] = F.when(v.isNull() | v.isin(list(unknown)), F.lit(label)).otherwise(v)
    return df.withColumns(out)


def absolute(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.abs(col))


def bucket_unlisted(df: DataFrame, col: str, values: Iterable[str], label: str) -> DataFrame:
    """Keep listed values and nulls; any other value becomes ``label``."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull() | c.isin(list(values)), c).otherwise(F.lit(label)))
