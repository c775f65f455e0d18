"""Deterministic deduplication.

Both operators are aggregations of a struct whose leading fields are the ordering keys and
whose last field is the whole row. ``max``/``min`` over that struct combine map-side before the
shuffle, so a key held by a third of all rows still costs only one partial row per map task,
unlike a window, which sorts every row of the key inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_completeness(cols: Sequence[str]) -> Column:
    """Number of non-null values among ``cols``."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def _pick(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column], largest: bool) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))
    agg = F.max(ranked) if largest else F.min(ranked)
    picked = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(agg.alias("_best"))
    return picked.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (e.g. the first in file order).
    Null keys form one group."""
    return _pick(df, key, order, largest=False)


def keep_best(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple; null order values lose."""
    return _pick(df, key, order, largest=True)


def dropped_by_keep_best(
    df: DataFrame, key: str, order: Sequence[Column], position: Column
) -> DataFrame:
    """Rows that lose ``keep_best`` to a better row of their key, with the winner's ``position``.

    ``position`` identifies a source line (e.g. file and line number). A line loaded twice is the
    same line: its repeats are not listed as losers of itself. Winners are found by a map-side
    combinable aggregation; the join back is an equi-join on the key, and adaptive execution
    splits the partition of a skewed key.
    """
    ranked = df.withColumns({
        "_rank": F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)]),
        "_pos": position,
    })
    winners = ranked.groupBy(F.col(key).alias("_wkey")).agg(
        F.max(F.struct(F.col("_rank"), F.col("_pos"))).alias("_w"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    j = ranked.join(winners, ranked[key] == winners["_wkey"], "inner")
    losers = j.where(F.col("_pos") != F.col("_w._pos"))
    return losers.select(*df.columns, F.col("_w._pos").alias("winner_position"))
