"""Quality profiling: counts, null profiles, duplicates, IQR outliers and raw audits.

Each profile is one aggregation over the table (all metrics of a table in one pass), reshaped
into a long (column, metric) table with ``explode`` of a literal array, which is a per-row
projection on a one-row or few-row result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualcube.functions.text import NULL_WORDS, is_missing
from qualcube.operators.quantiles import exact_quantiles


def _long(row: DataFrame, items: Sequence[tuple[str, Sequence[tuple[str, Column]]]]) -> DataFrame:
    """Reshape a one-row aggregate: one output row per item, fields given as expressions."""
    structs = [
        F.struct(F.lit(i).alias("_pos"), *[e.alias(n) for n, e in fields]) for i, (_, fields) in enumerate(items)
    ]
    return row.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*").drop("_pos")


def null_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Per column: null count and share (a 0-1 fraction; 0.0 on an empty table)."""
    cols = list(df.columns if cols is None else cols)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    items = [
        (c, [("column_name", F.lit(c)), ("nulls", F.col(f"_z{i}")),
             ("null_pct", F.coalesce(F.try_divide(F.col(f"_z{i}").cast("double"), F.col("_n")), F.lit(0.0)))])
        for i, c in enumerate(cols)
    ]
    return _long(row, items)


def missing_profile(df: DataFrame, cols: Iterable[str], words: Iterable[str] = NULL_WORDS) -> DataFrame:
    """Per raw text column: values missing (null, or a null word once stripped) and their share."""
    cols, words = list(cols), list(words)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(is_missing(c, words)).alias(f"_m{i}") for i, c in enumerate(cols)])
    items = [
        (c, [("column_name", F.lit(c)), ("n_missing", F.col(f"_m{i}")),
             ("missing_pct", F.coalesce(F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_n")), F.lit(0.0)))])
        for i, c in enumerate(cols)
    ]
    return _long(row, items)


def duplicate_count(key: Sequence[str] | str) -> Column:
    """Aggregate: surplus rows per key; null keys are duplicates of each other."""
    keys = [key] if isinstance(key, str) else list(key)
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def iqr_outliers(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Per column: non-null count, Q1, Q3 and the count of values strictly outside
    [Q1 - k*IQR, Q3 + k*IQR]; 0 when there are no values or IQR is 0.

    Exact quartiles are linearly interpolated and hold no column in one buffer. ``approx=True`` uses ``percentile_approx`` with rank error 1/accuracy,
    whose buffer is bounded whatever the input size. The quartiles are a scalar subquery, so
    the counting pass reads them without a join.
    """
    if approx:
        quartiles = [F.percentile_approx(c, [0.25, 0.75], accuracy) for c in cols]
        found = df
    else:
        pairs = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])
        found = exact_quantiles(df.select(F.inline(pairs)), ["column"], "value", [0.25, 0.75])
        quartiles = [F.max(F.when(F.col("column") == i, F.col("quantiles"))) for i in range(len(cols))]
    stats = found.agg(F.struct(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)]).alias("s")).scalar()
    flags, aggs, items = [], [], []
    for i, c in enumerate(cols):
        q1 = stats.getField(f"q{i}")[0].cast("double")
        q3 = stats.getField(f"q{i}")[1].cast("double")
        iqr = q3 - q1
        out = ((F.col(c) < q1 - k * iqr) | (F.col(c) > q3 + k * iqr)) & (iqr != 0)
        flags += [F.col(c).isNotNull().alias(f"_v{i}"), out.alias(f"_x{i}"), q1.alias(f"_a{i}"), q3.alias(f"_b{i}")]
        aggs += [F.count_if(f"_v{i}").alias(f"_n{i}"), F.count_if(f"_x{i}").alias(f"_o{i}"),
                 F.max(f"_a{i}").alias(f"_a{i}"), F.max(f"_b{i}").alias(f"_b{i}")]
        items.append((c, [("column_name", F.lit(c)), ("n_values", F.col(f"_n{i}")), ("q1", F.col(f"_a{i}")),
                          ("q3", F.col(f"_b{i}")), ("n_outliers", F.col(f"_o{i}"))]))
    # flags are computed in a projection (where the quartiles are a scalar subquery), then counted
    return _long(df.select(*flags).agg(*aggs), items)


def value_distribution(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct value (null included): rows and share of all rows.

    Values are unpivoted to (column, value) pairs and counted in one aggregation with map-side
    combine; the table size comes from a scalar subquery.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.try_divide(F.col("n").cast("double"), total))
