"""Numeric expressions that never raise under ANSI mode and never produce NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation. Hex, 'inf', 'NaN', decimal commas, currency symbols and
# thousands separators do not match.
DECIMAL: str = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Text to double; anything but a plain number becomes null. Numbers too large for a double are infinite."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def finite(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def to_double(c: Column | str) -> Column:
    """Text to double; anything that is not a finite plain number becomes null."""
    return finite(parse_double(c))


def within(c: Column | str, lo: float, hi: float) -> Column:
    """Keep a value inside [lo, hi]; null otherwise."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
