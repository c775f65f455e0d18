"""Declarative validation rules.

A ``Rule`` is a name, a boolean ``Column`` that is true when a row violates it, and whether a
violation discards the row. A null predicate means no violation. All rules of a table are
evaluated in one projection, and every count of the quality log comes from one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualcube.functions.text import digits_only


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column | None = None
    discard: bool = True
    # Table-level rule: surplus rows per key (null keys are duplicates of each other). Such a
    # rule is counted only; it never tags a row.
    unique_key: tuple[str, ...] = field(default=())

    @property
    def is_row_rule(self) -> bool:
        return self.violated is not None


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(name: str, col: str) -> Rule:
    return Rule(name, F.col(col).isNull())


def matches(name: str, col: str, regex: str) -> Rule:
    return Rule(name, F.col(col).isNotNull() & ~F.col(col).rlike(regex))


def one_of(name: str, col: str, values: Iterable[str]) -> Rule:
    return Rule(name, F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def in_range(name: str, col: str, lo: float, hi: float) -> Rule:
    return Rule(name, F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def ordered(name: str, start: str, end: str, where: Column | None = None) -> Rule:
    v = F.col(end) < F.col(start)
    return Rule(name, v if where is None else (where & v))


def coherent(name: str, start: str, end: str, hours: str, tolerance: float, discard: bool = False,
             exact: str | None = None) -> Rule:
    """Stated hours differ by more than ``tolerance`` from the column ``exact``, or without one from 24 x
    the day gap."""
    gap = F.col(exact) if exact else F.datediff(F.col(end), F.col(start)) * 24.0
    return Rule(name, F.abs(gap - F.col(hours)) > tolerance, discard)


def references(name: str, marker: str) -> Rule:
    """Violated when the boolean membership ``marker`` column is false."""
    return Rule(name, ~F.col(marker))


def digit_count(name: str, col: str, n: int) -> Rule:
    return Rule(name, F.col(col).isNotNull() & (F.length(digits_only(col)) != n))


def email_shape(name: str, col: str, pattern: str) -> Rule:
    return matches(name, col, pattern)


def required(name: str, cols: Sequence[str]) -> Rule:
    v = F.lit(False)
    for c in cols:
        v = v | F.col(c).isNull()
    return Rule(name, v)


def unique(name: str, key: Sequence[str] | str) -> Rule:
    keys = (key,) if isinstance(key, str) else tuple(key)
    return Rule(name, None, discard=False, unique_key=keys)


def violated(rule: Rule) -> Column:
    return F.coalesce(rule.violated, F.lit(False))


def tag_violations(
    df: DataFrame, rules: Sequence[Rule], failed: str = "failed_rules", discard: str = "_discard"
) -> DataFrame:
    """Add ``failed`` (names of the row rules violated, in rule order) and ``discard`` (whether
    any discarding rule is among them), in one projection.

    ``discard`` is one predicate over the name array rather than an OR of the rules: the
    optimizer cannot split it into conjuncts and push each one, with every cleaning expression
    inlined, below the joins that feed the rules.
    """
    row_rules = [r for r in rules if r.is_row_rule]
    names = F.array_compact(F.array(*[F.when(violated(r), F.lit(r.name)) for r in row_rules]))
    dropping = [r.name for r in row_rules if r.discard]
    drop = F.arrays_overlap(F.col(failed), F.array(*[F.lit(n) for n in dropping])) if dropping else F.lit(False)
    return df.withColumn(failed, names).withColumn(discard, F.coalesce(drop, F.lit(False)))


def split_valid(tagged: DataFrame, discard: str = "_discard") -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of a tagged frame."""
    return tagged.where(~F.col(discard)), tagged.where(F.col(discard))


def quality_log_row(tagged: DataFrame, rules: Sequence[Rule], discard: str = "_discard",
                    failed: str = "failed_rules") -> DataFrame:
    """One-row aggregate: total, valid and discarded rows and one count per rule."""
    aggs = [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col(discard)).alias("valid_records"),
        F.count_if(F.col(discard)).alias("discarded_records"),
    ]
    for r in rules:
        if r.is_row_rule:
            aggs.append(F.count_if(F.array_contains(F.col(failed), r.name)).alias(r.name))
        else:
            key = F.struct(*[F.col(k) for k in r.unique_key])
            aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias(r.name))
    return tagged.agg(*aggs)


def quality_log(tagged: DataFrame, rules: Sequence[Rule], discard: str = "_discard") -> DataFrame:
    """Quality log as rows (section, name, value): the three totals, then one row per rule in
    declaration order, with ``discards`` telling whether the rule drops rows."""
    row = quality_log_row(tagged, rules, discard)
    entries = [("summary", n, None) for n in ("total_records", "valid_records", "discarded_records")]
    entries += [("errors_by_rule", r.name, r.discard) for r in rules]
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("position"), F.lit(sec).alias("section"), F.lit(name).alias("name"),
            F.col(name).cast("bigint").alias("value"), F.lit(disc).cast("boolean").alias("discards"),
        )
        for i, (sec, name, disc) in enumerate(entries)
    ]))
    return row.select(stacked.alias("e")).select("e.*").drop("position")
