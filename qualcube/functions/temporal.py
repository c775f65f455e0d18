"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like instants accepted from landed text: a date, optionally a 'T' or space and HH:MM with
# optional seconds and fraction, optionally a 'Z' or +HH:MM zone suffix.
_INSTANT: str = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
ISO_TIMESTAMP: str = _INSTANT + r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
# The same without a zone, as most values are: these need no rewriting before they are cast.
LOCAL_TIMESTAMP: str = _INSTANT + "$"
_ZONE_SUFFIX: str = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """Parse an ISO-like instant as written (zone suffix ignored) to ``timestamp_ntz``.

    Each row is parsed on its own, so the result never depends on row order. Values of another
    shape, and impossible dates or times such as February 30, become null.
    """
    c = _col(c)
    local = F.regexp_replace(c, _ZONE_SUFFIX, "")
    return F.when(c.rlike(LOCAL_TIMESTAMP), c.try_cast("timestamp_ntz")).when(c.rlike(ISO_TIMESTAMP), local.try_cast("timestamp_ntz"))


def is_iso_timestamp(c: Column | str) -> Column:
    """True when a value has the ISO shape and is a real calendar date and time. Null on null."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_iso_timestamp(c).isNotNull())


def gap_hours(start: Column | str, end: Column | str) -> Column:
    """Exact, fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(3.6e9)
