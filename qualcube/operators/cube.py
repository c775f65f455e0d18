"""KPI cube: flags, calendar, the eighteen measures at monthly and lifetime grain, roll-ups
and derived KPIs.

Both grains come from one ``groupingSets`` aggregation: one scan of the rows, an ``Expand``
that emits each row once per grain, partial aggregation before the shuffle, and one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualcube.functions.numeric import safe_ratio
from qualcube.operators.quantiles import with_quantiles


@dataclass(frozen=True)
class KpiSpec:
    """Where the measures come from and the thresholds that define the flags."""

    id_col: str = "request_id"
    status: str = "status"
    priority: str = "priority"
    hours: str = "resolution_hours"
    rating: str = "satisfaction_rating"
    cost: str = "cost_soles"
    date_col: str = "created_at"
    closed_values: tuple[str, ...] = ("cerrado",)
    open_values: tuple[str, ...] = ("abierto", "en_proceso")
    sla_hours: float = 72.0
    high_rating: float = 4.0
    high_priority_values: tuple[str, ...] = ("alta", "critica")


CALENDAR = ("year", "month", "month_start")
HOURS_QUANTILES = (0.5, 0.9)

COUNT_MEASURES = (
    "total_requests", "closed_requests", "open_requests", "sla_breach_count", "closed_within_sla_count",
)
MEASURES = COUNT_MEASURES + (
    "avg_resolution_hours", "median_resolution_hours", "p90_resolution_hours", "avg_satisfaction",
    "high_satisfaction_count", "total_cost_soles", "avg_cost_soles", "high_priority_count",
)
RATES = ("closure_rate", "sla_breach_rate", "closed_within_sla_rate", "high_satisfaction_rate", "high_priority_rate")


def add_calendar(df: DataFrame, date_col: str = "created_at") -> DataFrame:
    """Add ``year``, ``month`` (int) and ``month_start`` (first day of the month, date)."""
    d = F.col(date_col).cast("date")
    return df.withColumns({"year": F.year(d), "month": F.month(d), "month_start": F.trunc(d, "month")})


def flag_exprs(spec: KpiSpec = KpiSpec()) -> dict[str, Column]:
    """The six row flags, false on null input."""
    status, hours = F.col(spec.status), F.col(spec.hours)
    closed = status.isin(list(spec.closed_values))

    def nn(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return {
        "is_closed": nn(closed),
        "is_open": nn(status.isin(list(spec.open_values))),
        "sla_breach": nn(hours > spec.sla_hours),
        "closed_within_sla": nn(closed & (hours <= spec.sla_hours)),
        "high_satisfaction": nn(F.col(spec.rating) >= spec.high_rating),
        "high_priority": nn(F.col(spec.priority).isin(list(spec.high_priority_values))),
    }


def add_flags(df: DataFrame, spec: KpiSpec = KpiSpec()) -> DataFrame:
    return df.withColumns(flag_exprs(spec))


def measure_exprs(spec: KpiSpec = KpiSpec()) -> list[Column]:
    """The aggregates of a group, in cube column order, without its quantiles."""
    f = flag_exprs(spec)
    hours = F.col(spec.hours)
    return [
        F.count(spec.id_col).alias("total_requests"),
        F.count_if(f["is_closed"]).alias("closed_requests"),
        F.count_if(f["is_open"]).alias("open_requests"),
        F.count_if(f["sla_breach"]).alias("sla_breach_count"),
        F.count_if(f["closed_within_sla"]).alias("closed_within_sla_count"),
        F.avg(hours).alias("avg_resolution_hours"),
        F.avg(spec.rating).alias("avg_satisfaction"),
        F.count_if(f["high_satisfaction"]).alias("high_satisfaction_count"),
        F.coalesce(F.sum(spec.cost), F.lit(0.0)).alias("total_cost_soles"),
        F.avg(spec.cost).alias("avg_cost_soles"),
        F.count_if(f["high_priority"]).alias("high_priority_count"),
    ]


def rate_exprs() -> dict[str, Column]:
    return {
        "closure_rate": safe_ratio("closed_requests", "total_requests"),
        "sla_breach_rate": safe_ratio("sla_breach_count", "total_requests"),
        "closed_within_sla_rate": safe_ratio("closed_within_sla_count", "closed_requests"),
        "high_satisfaction_rate": safe_ratio("high_satisfaction_count", "total_requests"),
        "high_priority_rate": safe_ratio("high_priority_count", "total_requests"),
    }


def _finish(agg: DataFrame) -> DataFrame:
    return agg.withColumns({
        "median_resolution_hours": F.col("_q")[0].cast("double"),
        "p90_resolution_hours": F.col("_q")[1].cast("double"),
    }).drop("_q").withColumns(rate_exprs())


def kpi_aggregate(rows: DataFrame, keys: Sequence[str], spec: KpiSpec = KpiSpec()) -> DataFrame:
    """The eighteen KPIs per group of ``keys`` (null keys form their own groups)."""
    groups = rows.groupBy(*keys).agg(*measure_exprs(spec))
    out = _finish(with_quantiles(groups, rows, keys, spec.hours, HOURS_QUANTILES, "_q"))
    return out.select(*keys, *MEASURES, *RATES)


def kpi_cube(rows: DataFrame, dims: Sequence[str], spec: KpiSpec = KpiSpec()) -> DataFrame:
    """Monthly grain (dated rows, by year, month, month_start and ``dims``; ``is_lifetime`` 0)
    stacked with the lifetime grain (all rows, by ``dims``; year and month 0, month_start
    null; ``is_lifetime`` 1), in one aggregation."""
    cal = add_calendar(rows, spec.date_col)
    keys = [*CALENDAR, *dims]
    # A cell of all dimensions is small, so its distinct hours fit the buffer of one aggregation.
    q = F.percentile(spec.hours, F.array(*map(F.lit, HOURS_QUANTILES)))
    agg = cal.groupingSets([keys, list(dims)], *keys).agg(*measure_exprs(spec), q.alias("_q"), F.grouping_id().alias("_gid"))
    lifetime = F.col("_gid") != 0
    # the monthly grouping set also forms a group of undated rows, which belongs to no month
    agg = agg.where(lifetime | F.col("year").isNotNull())
    agg = _finish(agg).withColumns({
        "year": F.when(lifetime, F.lit(0)).otherwise(F.col("year")).cast("int"),
        "month": F.when(lifetime, F.lit(0)).otherwise(F.col("month")).cast("int"),
        "month_start": F.when(~lifetime, F.col("month_start")),
        "is_lifetime": lifetime.cast("int"),
    })
    return agg.select(*keys, *MEASURES, *RATES, "is_lifetime")


def rollup(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up the additive cube columns over ``keys`` and recompute the rates as ratios of sums.
    Means and quantiles do not add up and are left out."""
    sums = [
        *COUNT_MEASURES, "high_satisfaction_count", "high_priority_count",
    ]
    agg = cube.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.sum("total_cost_soles").alias("total_cost_soles"),
    )
    return agg.withColumns({
        "closure_rate": safe_ratio("closed_requests", "total_requests"),
        "sla_breach_rate": safe_ratio("sla_breach_count", "total_requests"),
        "closed_within_sla_rate": safe_ratio("closed_within_sla_count", "closed_requests"),
    })


def derived_kpi_exprs() -> dict[str, Column]:
    """Catalogue KPIs derived from one row of cube columns; null on a zero divisor."""
    return {
        "backlog_rate": safe_ratio("open_requests", "total_requests"),
        "high_impact_closed": F.col("closed_requests").cast("double") * F.col("high_priority_rate"),
        "high_satisfaction_per_closed": safe_ratio("high_satisfaction_count", "closed_requests"),
        "cost_per_request": safe_ratio("total_cost_soles", "total_requests"),
        "cost_per_closed": safe_ratio("total_cost_soles", "closed_requests"),
        "avg_resolution_days": F.col("avg_resolution_hours") / F.lit(24.0),
    }


def iso_week_parts(date_col: Column) -> dict[str, Column]:
    """ISO-8601 week number and week-numbering year of a date."""
    thursday = F.date_add(date_col, 3 - ((F.dayofweek(date_col) + 5) % 7))
    return {"iso_year": F.year(thursday), "week": F.weekofyear(date_col)}
