"""Dashboard queries over the KPI cube: grain and slice selection, facets, trends, headline
figures, breakdowns, preview, ranking and pivot.

Selections become ``isin`` filters on the cube scan, so Parquet pushes them down.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualcube.functions.numeric import safe_ratio


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. An empty tuple filters nothing; year and month only apply to the
    monthly grain."""

    lifetime: bool = False
    years: tuple[int, ...] = ()
    months: tuple[int, ...] = ()
    categories: tuple[str, ...] = ()
    channels: tuple[str, ...] = ()
    statuses: tuple[str, ...] = ()
    office_ids: tuple[str, ...] = ()
    departments: tuple[str, ...] = ()


DIMENSION_FILTERS = (("category", "categories"), ("channel", "channels"), ("status", "statuses"))
EXTRA_FILTERS = (("office_id", "office_ids"), ("department", "departments"))


def _isin(col: str, values: Sequence) -> Column | None:
    return F.col(col).isin(list(values)) if values else None


def _apply(df: DataFrame, conds: Sequence[Column | None]) -> DataFrame:
    for c in conds:
        if c is not None:
            df = df.where(c)
    return df


def select_grain(cube: DataFrame, lifetime: bool) -> DataFrame:
    return cube.where(F.col("is_lifetime") == (1 if lifetime else 0))


def time_filters(sel: Selection, year: str = "year", month: str = "month") -> list[Column | None]:
    if sel.lifetime:
        return []
    return [_isin(year, sel.years), _isin(month, sel.months)]


def dimension_filters(sel: Selection, extra: bool = True) -> list[Column | None]:
    pairs = DIMENSION_FILTERS + (EXTRA_FILTERS if extra else ())
    return [_isin(col, getattr(sel, attr)) for col, attr in pairs]


def slice_cube(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Cube rows of the chosen grain under all filters of ``sel``."""
    return _apply(select_grain(cube, sel.lifetime), [*time_filters(sel), *dimension_filters(sel)])


def trend_rows(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Monthly cube rows filtered as the trend panels do: time filters on monthly views only,
    the dimension filters always."""
    return _apply(select_grain(cube, False), [*time_filters(sel), *dimension_filters(sel)])


def facet_values(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Cascading filter options: each facet lists the distinct values left by the filters before
    it. Rows (facet, value) with the value as text."""
    df = select_grain(cube, sel.lifetime)
    steps = [] if sel.lifetime else [("year", sel.years), ("month", sel.months)]
    steps += [("category", sel.categories), ("channel", sel.channels), ("status", sel.statuses)]
    parts = []
    for col, chosen in steps:
        parts.append(df.select(F.lit(col).alias("facet"), F.col(col).cast("string").alias("value")).distinct())
        df = _apply(df, [_isin(col, chosen)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yearly_trend(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    return trend_rows(cube, sel).groupBy("year").agg(F.sum("total_requests").cast("bigint").alias("total"))


def monthly_trend(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    rows = trend_rows(cube, sel).where(F.col("month_start").isNotNull())
    return rows.groupBy("month_start").agg(F.sum("total_requests").cast("bigint").alias("total"))


HEADLINE_MEANS = ("closure_rate", "sla_breach_rate", "avg_resolution_hours", "avg_satisfaction")


def headline_kpis(cube: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Total requests and plain (unweighted) means over the slice's cube rows."""
    s = slice_cube(cube, sel)
    return s.agg(
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        *[F.avg(c).alias(c) for c in HEADLINE_MEANS],
    )


def breakdown(cube: DataFrame, dim: str, sel: Selection = Selection()) -> DataFrame:
    """Per value of ``dim``: summed volume and the unweighted mean SLA breach rate."""
    return slice_cube(cube, sel).groupBy(dim).agg(
        F.sum("total_requests").cast("bigint").alias("total"), F.avg("sla_breach_rate").alias("sla")
    )


PREVIEW_ORDER = (
    "year", "month", "month_start", "category", "request_type", "channel", "status", "priority",
    "department", "province", "district", "office_id", "office_name", "categoria_principal",
)


def preview(cube: DataFrame, sel: Selection = Selection(), n: int = 200) -> DataFrame:
    """First ``n`` slice rows in group-key order (ascending, nulls last); lifetime rows show year
    'Lifetime' and an empty month. The limit is the feature: a top-n with a total order."""
    s = slice_cube(cube, sel)
    top = s.orderBy(*[F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]).limit(n)
    life = F.col("is_lifetime") == 1
    return top.withColumns({
        "year": F.when(life, F.lit("Lifetime")).otherwise(F.col("year").cast("string")),
        "month": F.when(life, F.lit("")).otherwise(F.col("month").cast("string")),
    })


def weighted_rows(rows: DataFrame, sel: Selection, date_col: str = "created_at") -> DataFrame:
    """Request rows under a selection: monthly views keep dated rows and filter the year and
    month of ``date_col``; all views filter the dimension lists."""
    if not sel.lifetime:
        d = F.col(date_col)
        rows = rows.where(d.isNotNull())
        rows = _apply(rows, [
            F.year(d).isin(list(sel.years)) if sel.years else None,
            F.month(d).isin(list(sel.months)) if sel.months else None,
        ])
    return _apply(rows, dimension_filters(sel))


def weighted_headline(rows: DataFrame, sel: Selection = Selection(), sla_hours: float = 72.0) -> DataFrame:
    """Headline figures as ratios of sums over the selected requests."""
    r = weighted_rows(rows, sel)
    total = F.count("request_id")
    return r.agg(
        total.alias("total_requests"),
        safe_ratio(F.count_if(F.col("status") == "cerrado"), total).alias("closure_rate"),
        safe_ratio(F.count_if(F.col("resolution_hours") > sla_hours), total).alias("sla_breach_rate"),
        F.avg("resolution_hours").alias("avg_resolution_hours"),
        F.avg("satisfaction_rating").alias("avg_satisfaction"),
    )


def weighted_breakdowns(
    rows: DataFrame, sel: Selection = Selection(), dims: Sequence[str] = ("category", "channel"),
    sla_hours: float = 72.0,
) -> DataFrame:
    """Per (dimension, value): request count and SLA breach rate as a ratio of sums. Both
    dimensions come from one pass: each row is emitted once per dimension."""
    r = weighted_rows(rows, sel).where(F.col("request_id").isNotNull())
    pairs = r.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("p"),
        (F.col("resolution_hours") > sla_hours).alias("_breach"),
    ).select("p.*", "_breach")
    agg = pairs.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("_breach")).alias("_b")
    )
    return agg.select("dimension", "value", "total", safe_ratio("_b", "total").alias("sla_breach_rate"))


def rate_trend(cube: DataFrame) -> DataFrame:
    """Monthly volume, closure rate and SLA breach rate as ratios of sums over monthly rows."""
    m = select_grain(cube, False).groupBy("month_start").agg(
        F.sum("total_requests").cast("bigint").alias("total_requests"),
        F.sum("closed_requests").alias("_c"), F.sum("sla_breach_count").alias("_b"),
    )
    return m.select(
        "month_start", "total_requests",
        safe_ratio("_c", "total_requests").alias("closure_rate"),
        safe_ratio("_b", "total_requests").alias("sla_breach_rate"),
    )


def geo_ranking(cube: DataFrame, levels: Sequence[str] = ("department", "province", "district")) -> DataFrame:
    """Lifetime volume per location path at each level, ranked with ties sharing a rank.

    The paths are aggregated first (one row per path), so the ranking window sorts only the
    distinct paths of a level.
    """
    life = select_grain(cube, True)
    keys = list(levels)
    agg = life.groupingSets([keys[: i + 1] for i in range(len(keys))], *keys).agg(
        F.sum("total_requests").cast("bigint").alias("total_requests"), F.grouping_id().alias("_gid")
    )
    n = len(keys)
    level = F.lit(None).cast("string")
    for i in range(n):
        gid = (1 << (n - i - 1)) - 1
        level = F.when(F.col("_gid") == gid, F.lit(keys[i])).otherwise(level)
    agg = agg.withColumn("level", level)
    w = Window.partitionBy("level").orderBy(F.col("total_requests").desc())
    return agg.select("level", *keys, "total_requests", F.rank().over(w).cast("int").alias("rank"))


def backlog_matrix(cube: DataFrame, statuses: Sequence[str] = ("abierto", "en_proceso", "cerrado", "anulado")) -> DataFrame:
    """Lifetime requests by priority (rows) and status (columns), plus other statuses and total."""
    life = select_grain(cube, True)
    known = F.col("status").isin(list(statuses))
    aggs = [F.coalesce(F.sum(F.when(F.col("status") == s, F.col("total_requests"))), F.lit(0)).cast("bigint").alias(s)
            for s in statuses]
    aggs.append(F.coalesce(F.sum(F.when(~known | F.col("status").isNull(), F.col("total_requests"))), F.lit(0))
                .cast("bigint").alias("other_status"))
    aggs.append(F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("total"))
    return life.groupBy("priority").agg(*aggs)
