"""Column profiles that add up: what a table holds, kept current without reading old rows again.

A profile has one row per period and column: counts, a sketch of its distinct values and one of its
numbers. Profiles of different rows merge into the profile of all of them, so a new delivery costs one pass
over its own rows. Distinct counts are within about 5 % and ranks within about 2 % in nearly all cases.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 400  # of the sketches of numbers; rank errors shrink in proportion


def column_profiles(rows: DataFrame, period: Column, values: Mapping[str, Column], numbers: Mapping[str, Column]) -> DataFrame:
    """One row per ``period`` and column: ``n_rows``, ``n_values``, ``n_numbers``, and the sketches ``distinct`` and
    ``spread``.

    ``values`` has each column as text, null where a value is missing; ``numbers`` those that can be read as
    numbers. A null period is a period of its own."""
    nothing = F.lit(None).cast("double")
    table = rows.select(period.alias("period"), *[v.alias(f"v{i}") for i, v in enumerate(values.values())],
                        *[numbers.get(name, nothing).cast("double").alias(f"x{i}") for i, name in enumerate(values)])
    counts, items = [F.count("*").alias("n_rows")], []
    for i, name in enumerate(values):
        numeric = name in numbers
        counts += [F.count(f"v{i}").alias(f"n{i}"), F.hll_sketch_agg(f"v{i}").alias(f"d{i}")]
        if numeric:
            counts += [F.count(f"x{i}").alias(f"m{i}"), F.kll_sketch_agg_double(f"x{i}", SKETCH_SIZE).alias(f"s{i}")]
        items.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n_values"), F.col(f"d{i}").alias("distinct"),
            (F.col(f"m{i}") if numeric else F.lit(0).cast("bigint")).alias("n_numbers"),
            (F.when(F.col(f"m{i}") > 0, F.col(f"s{i}")) if numeric else F.lit(None).cast("binary")).alias("spread")))
    return table.groupBy("period").agg(*counts).select("period", "n_rows", F.inline(F.array(*items)))


def _merged() -> dict[str, Column]:
    return {n: F.sum(n) for n in ("n_rows", "n_values", "n_numbers")} | {
        "distinct": F.hll_union_agg("distinct"), "spread": F.kll_merge_agg_double("spread", SKETCH_SIZE)}


def profile_history(profiles: DataFrame) -> DataFrame:
    """Each period beside everything up to its end.

    ``profiles`` may hold several rows for a period and column, from different deliveries. Returned per period and
    column: ``n_rows``, ``missing_rate``, ``n_distinct`` and ``median`` of the period; the same over all periods up to
    it, with ``_to_date``; and ``median_rank``: the share, in steps of 0.01, of all earlier numbers that are
    at most the period's median. It is near 0.5 while a column keeps its habits, and null without earlier numbers."""
    periods = profiles.groupBy("period", "column_name").agg(*[c.alias(n) for n, c in _merged().items()])
    by_time = Window.partitionBy("column_name").orderBy("period")
    to_date, before = by_time.rowsBetween(Window.unboundedPreceding, 0), by_time.rowsBetween(Window.unboundedPreceding, -1)
    table = periods.select("*", *[c.over(to_date).alias(f"{n}_to_date") for n, c in _merged().items()],
                           F.sum("n_numbers").over(before).alias("n_earlier"), F.kll_merge_agg_double("spread", SKETCH_SIZE).over(before).alias("earlier"))

    def figures(end: str) -> list[Column]:
        return [F.col(f"n_rows{end}"), (1 - F.col(f"n_values{end}") / F.col(f"n_rows{end}")).alias(f"missing_rate{end}"),
                F.hll_sketch_estimate(f"distinct{end}").alias(f"n_distinct{end}"), _median(end).alias(f"median{end}")]

    percentiles = F.kll_sketch_get_quantile_double("earlier", F.array(*[F.lit(k / 100) for k in range(1, 100)]))
    rank = F.when((F.col("n_earlier") > 0) & (F.col("n_numbers") > 0), F.size(F.filter(percentiles, lambda q: q <= _median(""))) / 100)
    return table.select("period", "column_name", *figures(""), *figures("_to_date"), rank.alias("median_rank"))


def _median(end: str) -> Column:
    return F.when(F.col(f"n_numbers{end}") > 0, F.kll_sketch_get_quantile_double(f"spread{end}", F.lit(0.5)))
