"""Silver -> Gold jobs: the KPI cube, the request-level table, roll-ups, derived KPIs,
quantile tables and cross-layer reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.functions.numeric import safe_ratio
from qualcube.operators.cube import (
    CALENDAR, MEASURES, RATES, derived_kpi_exprs, iso_week_parts, kpi_aggregate, rollup,
)
from qualcube.operators.quantiles import with_quantiles
from qualcube.operators.serving import select_grain
from qualcube.plans import service_requests as sr
from qualcube.plans.inputs import bronze_requests, silver_offices
from qualcube.plans.silver import stored_silver
from qualcube.plans.stored import stored
from qualcube.plans.sqltext import with_layers
from qualcube.sources.layers import read_layer, write_layer
from qualcube.sources.workspace import new_run_dir

CUBE_KEYS = ("is_lifetime", *CALENDAR, *sr.GOLD_DIMENSIONS)


def rows_for(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows R: stored Silver requests joined to Silver offices and normalized."""
    return sr.gold_rows(stored_silver(spark, base_dir), silver_offices(spark, base_dir))


def cube_for(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored Gold cube (built once per session for these inputs)."""
    return stored(spark, base_dir, "gold_cube", ("service_requests", "offices"),
                  lambda: sr.gold_cube(rows_for(spark, base_dir)))


# --- jobs -------------------------------------------------------------------------------------

def gold_kpi_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver to Gold: the 33-column KPI cube at monthly and lifetime grain, written as one
    table and read back."""
    path = write_layer(sr.gold_cube(rows_for(spark, base_dir)), new_run_dir(spark, "gold_kpi_cube"))
    return read_layer(spark, path)


def request_detail(rows: DataFrame) -> DataFrame:
    """Request-level Gold: rows with an id, office data, calendar parts (0 when undated),
    ISO week, resolution days (half-even, 2 places) and closed / breach flags; no contact or
    coordinate columns."""
    d = F.col("created_at")
    dated = d.isNotNull()
    return rows.where(F.col("request_id").isNotNull()).select(
        "request_id", "citizen_id", "office_id", "office_name", "categoria_principal", "request_type",
        "category", "subcategory", "channel", "status", "priority", "department", "province", "district",
        "created_at", "closed_at",
        F.when(dated, F.year(d)).otherwise(0).cast("int").alias("year"),
        F.when(dated, F.month(d)).otherwise(0).cast("int").alias("month"),
        F.when(dated, F.weekofyear(d)).otherwise(0).cast("int").alias("week"),
        "resolution_hours",
        # half-even to 2 places on the scaled double, as numpy and pandas round
        (F.rint(F.col("resolution_hours") / 24.0 * 100.0) / 100.0).alias("resolution_days"),
        "satisfaction_rating", "cost_soles",
        (F.col("status") == "cerrado").cast("int").alias("is_closed"),
        F.coalesce(F.col("resolution_hours") > sr.KPIS.sla_hours, F.lit(False)).cast("int").alias("sla_breach"),
    )


def gold_request_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    path = write_layer(request_detail(rows_for(spark, base_dir)), new_run_dir(spark, "gold_request_detail"))
    return read_layer(spark, path)


def weekly_trend(detail: DataFrame) -> DataFrame:
    """Per ISO week of creation: requests, closures, SLA breaches and breach rate."""
    d = F.col("created_at")
    wk = iso_week_parts(d)
    dated = detail.where(d.isNotNull()).select(
        wk["iso_year"].alias("iso_year"), wk["week"].alias("week"), "is_closed", "sla_breach")
    agg = dated.groupBy("iso_year", "week").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("is_closed").cast("bigint").alias("closed_requests"),
        F.sum("sla_breach").cast("bigint").alias("sla_breach_count"),
    )
    return agg.withColumn("sla_breach_rate", safe_ratio("sla_breach_count", "total_requests"))


def weekly_request_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_trend(request_detail(rows_for(spark, base_dir)))


def derived_kpi_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cube row: backlog rate, high-impact closures, satisfaction per closure, cost per
    request and per closed case, and mean resolution days."""
    cube = cube_for(spark, base_dir)
    keys = [k for k in CUBE_KEYS if k != "month_start"]
    return cube.select(*keys, *[e.alias(n) for n, e in derived_kpi_exprs().items()])


def gold_rollup_office_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cube rolled up to office and month; rates as ratios of sums."""
    monthly = select_grain(cube_for(spark, base_dir), False)
    return rollup(monthly, ["office_id", "office_name", "month_start"])


def monthly_sla_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, closure rate, SLA breach rate and exact p90 resolution hours per month and
    office name, from dated Gold rows."""
    return sla_kpis(rows_for(spark, base_dir))


def sla_kpis(rows: DataFrame) -> DataFrame:
    dated = rows.where(F.col("created_at").isNotNull()).withColumn("month_start", F.trunc("created_at", "month"))
    closed = F.count_if(F.col("status") == "cerrado")
    breach = F.count_if(F.col("resolution_hours") > sr.KPIS.sla_hours)
    total = F.count("request_id")
    groups = dated.groupBy("month_start", "office_name").agg(
        total.alias("total_requests"),
        safe_ratio(closed, total).alias("closure_rate"),
        safe_ratio(breach, total).alias("sla_breach_rate"),
    )
    found = with_quantiles(groups, dated, ["month_start", "office_name"], "resolution_hours", [0.9])
    return found.select(*groups.columns, F.col("quantiles")[0].alias("p90_resolution_hours"))


def monthly_kpi_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue KPI per month over all requests at once (ratios of sums, exact
    quantiles), plus the derived KPIs."""
    rows = rows_for(spark, base_dir)
    dated = rows.where(F.col("created_at").isNotNull()).withColumn("month_start", F.trunc("created_at", "month"))
    agg = kpi_aggregate(dated, ["month_start"], sr.KPIS)
    return agg.select("month_start", *MEASURES, *RATES, *[e.alias(n) for n, e in derived_kpi_exprs().items()])


def category_resolution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: count of rows with hours, exact median and p90, and maximum."""
    rows = rows_for(spark, base_dir)
    agg = rows.groupBy("category").agg(
        F.count("resolution_hours").alias("n_with_hours"), F.max("resolution_hours").alias("max_hours"))
    found = with_quantiles(agg, rows, ["category"], "resolution_hours", [0.5, 0.9])
    return found.select("category", "n_with_hours", F.col("quantiles")[0].alias("median_hours"),
                        F.col("quantiles")[1].alias("p90_hours"), "max_hours")


def approx_monthly_resolution_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 hours per month and office (rank error 1/accuracy, within
    1% of n); the sketch buffer per group is bounded whatever the group size."""
    rows = rows_for(spark, base_dir)
    dated = rows.where(F.col("created_at").isNotNull() & F.col("resolution_hours").isNotNull())
    dated = dated.withColumn("month_start", F.trunc("created_at", "month"))
    agg = dated.groupBy("month_start", "office_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("resolution_hours", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("month_start", "office_id", "n", F.col("_q")[0].cast("double").alias("p50_hours"),
                      F.col("_q")[1].cast("double").alias("p90_hours"))


def reconcile(bronze: DataFrame, silver: DataFrame, cube: DataFrame) -> DataFrame:
    """One row of cross-layer counts and the three consistency flags. Each layer is reduced
    to one row first; the rows are combined as scalar subqueries."""
    b = bronze.agg(F.count(F.lit(1))).scalar()
    s = silver.agg(F.struct(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("ids"),
        F.count("created_at").alias("dated"))).scalar()
    g = cube.agg(F.struct(
        F.coalesce(F.sum(F.when(F.col("is_lifetime") == 0, F.col("total_requests"))), F.lit(0)).cast("bigint").alias("m"),
        F.coalesce(F.sum(F.when(F.col("is_lifetime") == 1, F.col("total_requests"))), F.lit(0)).cast("bigint").alias("l"),
    )).scalar()
    one = bronze.sparkSession.range(1)
    out = one.select(
        b.alias("bronze_rows"), s.rows.alias("silver_rows"), s.ids.alias("silver_distinct_ids"),
        s.dated.alias("silver_dated_rows"), g.m.alias("gold_monthly_total"), g.l.alias("gold_lifetime_total"))
    return out.withColumns({
        "ids_unique": F.col("silver_rows") == F.col("silver_distinct_ids"),
        "lifetime_matches": F.col("gold_lifetime_total") == F.col("silver_rows"),
        "monthly_matches": F.col("gold_monthly_total") == F.col("silver_dated_rows"),
    })


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile(bronze_requests(spark, base_dir), stored_silver(spark, base_dir), cube_for(spark, base_dir))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

GOLD_KPI_CUBE_SQL = with_layers("SELECT * FROM gold_cube")
GOLD_REQUEST_DETAIL_SQL = with_layers("""
SELECT request_id, citizen_id, office_id, office_name, categoria_principal, request_type, category, subcategory,
       channel, status, priority, department, province, district, created_at, closed_at,
       CAST(coalesce(year(created_at), 0) AS INTEGER) AS year, CAST(coalesce(month(created_at), 0) AS INTEGER) AS month,
       CAST(coalesce(weekofyear(created_at), 0) AS INTEGER) AS week, resolution_hours,
       round_even(resolution_hours / 24 * 100, 0) / 100 AS resolution_days, satisfaction_rating, cost_soles,
       CAST(status = 'cerrado' AS INTEGER) AS is_closed, CAST(coalesce(resolution_hours > 72, false) AS INTEGER) AS sla_breach
FROM gold_rows WHERE request_id IS NOT NULL
""")
WEEKLY_REQUEST_TREND_SQL = with_layers("""
SELECT CAST(isoyear(created_at) AS INTEGER) AS iso_year, CAST(weekofyear(created_at) AS INTEGER) AS week,
       count(*) AS total_requests, count(*) FILTER (WHERE status = 'cerrado') AS closed_requests,
       count(*) FILTER (WHERE resolution_hours > 72) AS sla_breach_count,
       count(*) FILTER (WHERE resolution_hours > 72) / count(*) AS sla_breach_rate
FROM gold_rows WHERE request_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
""")
_KEYS_SQL = "is_lifetime, year, month, " + ", ".join(sr.GOLD_DIMENSIONS)
DERIVED_KPI_TABLE_SQL = with_layers(f"""
SELECT {_KEYS_SQL},
       open_requests / nullif(total_requests, 0) AS backlog_rate,
       closed_requests * high_priority_rate AS high_impact_closed,
       high_satisfaction_count / nullif(closed_requests, 0) AS high_satisfaction_per_closed,
       total_cost_soles / nullif(total_requests, 0) AS cost_per_request,
       total_cost_soles / nullif(closed_requests, 0) AS cost_per_closed,
       avg_resolution_hours / 24 AS avg_resolution_days
FROM gold_cube
""")
GOLD_ROLLUP_OFFICE_MONTH_SQL = with_layers("""
SELECT office_id, office_name, month_start, sum(total_requests) AS total_requests, sum(closed_requests) AS closed_requests,
       sum(open_requests) AS open_requests, sum(sla_breach_count) AS sla_breach_count,
       sum(closed_within_sla_count) AS closed_within_sla_count, sum(high_satisfaction_count) AS high_satisfaction_count,
       sum(high_priority_count) AS high_priority_count, sum(total_cost_soles) AS total_cost_soles,
       sum(closed_requests) / nullif(sum(total_requests), 0) AS closure_rate,
       sum(sla_breach_count) / nullif(sum(total_requests), 0) AS sla_breach_rate,
       sum(closed_within_sla_count) / nullif(sum(closed_requests), 0) AS closed_within_sla_rate
FROM gold_cube WHERE is_lifetime = 0 GROUP BY office_id, office_name, month_start
""")
MONTHLY_SLA_KPIS_SQL = with_layers("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, office_name, count(request_id) AS total_requests,
       count(*) FILTER (WHERE status = 'cerrado') / nullif(count(request_id), 0) AS closure_rate,
       count(*) FILTER (WHERE resolution_hours > 72) / nullif(count(request_id), 0) AS sla_breach_rate,
       quantile_cont(resolution_hours, 0.9) AS p90_resolution_hours
FROM gold_rows WHERE created_at IS NOT NULL GROUP BY 1, 2
""")
MONTHLY_KPI_CATALOG_SQL = with_layers("""
SELECT month_start, total_requests, closed_requests, open_requests, sla_breach_count, closed_within_sla_count,
       avg_resolution_hours, median_resolution_hours, p90_resolution_hours, avg_satisfaction, high_satisfaction_count,
       total_cost_soles, avg_cost_soles, high_priority_count, closure_rate, sla_breach_rate, closed_within_sla_rate,
       high_satisfaction_rate, high_priority_rate,
       open_requests / nullif(total_requests, 0) AS backlog_rate, closed_requests * high_priority_rate AS high_impact_closed,
       high_satisfaction_count / nullif(closed_requests, 0) AS high_satisfaction_per_closed,
       total_cost_soles / nullif(total_requests, 0) AS cost_per_request,
       total_cost_soles / nullif(closed_requests, 0) AS cost_per_closed, avg_resolution_hours / 24 AS avg_resolution_days
FROM (SELECT *, closed_requests / nullif(total_requests, 0) AS closure_rate,
        sla_breach_count / nullif(total_requests, 0) AS sla_breach_rate,
        closed_within_sla_count / nullif(closed_requests, 0) AS closed_within_sla_rate,
        high_satisfaction_count / nullif(total_requests, 0) AS high_satisfaction_rate,
        high_priority_count / nullif(total_requests, 0) AS high_priority_rate
      FROM (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, count(request_id) AS total_requests,
        count(*) FILTER (WHERE status = 'cerrado') AS closed_requests,
        count(*) FILTER (WHERE status IN ('abierto', 'en_proceso')) AS open_requests,
        count(*) FILTER (WHERE resolution_hours > 72) AS sla_breach_count,
        count(*) FILTER (WHERE status = 'cerrado' AND resolution_hours <= 72) AS closed_within_sla_count,
        avg(resolution_hours) AS avg_resolution_hours, quantile_cont(resolution_hours, 0.5) AS median_resolution_hours,
        quantile_cont(resolution_hours, 0.9) AS p90_resolution_hours, avg(satisfaction_rating) AS avg_satisfaction,
        count(*) FILTER (WHERE satisfaction_rating >= 4) AS high_satisfaction_count,
        coalesce(sum(cost_soles), 0.0) AS total_cost_soles, avg(cost_soles) AS avg_cost_soles,
        count(*) FILTER (WHERE priority IN ('alta', 'critica')) AS high_priority_count
      FROM gold_rows WHERE created_at IS NOT NULL GROUP BY 1))
""")
CATEGORY_RESOLUTION_QUANTILES_SQL = with_layers("""
SELECT category, count(resolution_hours) AS n_with_hours, quantile_cont(resolution_hours, 0.5) AS median_hours,
       quantile_cont(resolution_hours, 0.9) AS p90_hours, max(resolution_hours) AS max_hours
FROM gold_rows GROUP BY category
""")
LAYER_RECONCILIATION_SQL = with_layers("""
SELECT b.n AS bronze_rows, s.n AS silver_rows, s.ids AS silver_distinct_ids, s.dated AS silver_dated_rows,
       g.m AS gold_monthly_total, g.l AS gold_lifetime_total, s.n = s.ids AS ids_unique, g.l = s.n AS lifetime_matches,
       g.m = s.dated AS monthly_matches
FROM (SELECT count(*) AS n FROM service_requests) b,
     (SELECT count(*) AS n, count(DISTINCT request_id) AS ids, count(created_at) AS dated FROM silver) s,
     (SELECT CAST(coalesce(sum(total_requests) FILTER (WHERE is_lifetime = 0), 0) AS BIGINT) AS m,
             CAST(coalesce(sum(total_requests) FILTER (WHERE is_lifetime = 1), 0) AS BIGINT) AS l FROM gold_cube) g
""")
