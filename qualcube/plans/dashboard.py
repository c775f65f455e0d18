"""Dashboard jobs over the Gold cube (and, for weighted figures, the Gold rows): facets,
trends, headline KPIs, breakdowns, preview, planned panels, CSV export and batch answers for
stored dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.operators import serving as S
from qualcube.operators.views import answer_views_kpis, answer_views_quantiles, answer_views_trends
from qualcube.plans.gold import cube_for, rows_for
from qualcube.sources.layers import export_csv, read_csv_export
from qualcube.sources.tables import load_table
from qualcube.sources.workspace import new_run_dir
from qualcube.plans.sqltext import with_layers

DEFAULT = S.Selection()


def dashboard_facets(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.facet_values(cube_for(spark, base_dir), sel)


def dashboard_yearly_trend(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.yearly_trend(cube_for(spark, base_dir), sel)


def dashboard_monthly_trend(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.monthly_trend(cube_for(spark, base_dir), sel)


def dashboard_headline_kpis(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.headline_kpis(cube_for(spark, base_dir), sel)


def dashboard_category_breakdown(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.breakdown(cube_for(spark, base_dir), "category", sel)


def dashboard_channel_breakdown(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.breakdown(cube_for(spark, base_dir), "channel", sel)


def dashboard_summary_preview(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.preview(cube_for(spark, base_dir), sel, 200)


def dashboard_office_location_slice(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    """Headline figures with the office and department filters added to the selection."""
    return S.headline_kpis(cube_for(spark, base_dir), sel)


def weighted_headline_kpis(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.weighted_headline(rows_for(spark, base_dir), sel)


def weighted_breakdowns(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    return S.weighted_breakdowns(rows_for(spark, base_dir), sel)


def monthly_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.rate_trend(cube_for(spark, base_dir))


def geo_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.geo_ranking(cube_for(spark, base_dir))


def backlog_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.backlog_matrix(cube_for(spark, base_dir))


def filtered_csv_export(spark: SparkSession, base_dir: str, sel: S.Selection = DEFAULT) -> DataFrame:
    """Write the selection's cube rows as CSV with a header, and return them read back from
    the file with the cube's column types."""
    cube = cube_for(spark, base_dir)
    path = export_csv(S.slice_cube(cube, sel), new_run_dir(spark, "dashboard_export"))
    return read_csv_export(spark, path, cube.schema)



def dashboard_view_batch_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of every stored dashboard view, weighted or not as each view asks."""
    return answer_views_kpis(load_table(spark, base_dir, "dashboard_views"), cube_for(spark, base_dir),
                             rows_for(spark, base_dir))


def dashboard_view_batch_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly request trend of every stored dashboard view."""
    return answer_views_trends(load_table(spark, base_dir, "dashboard_views"), cube_for(spark, base_dir))
def dashboard_view_batch_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and p90 resolution hours of every stored dashboard view's requests."""
    found = answer_views_quantiles(load_table(spark, base_dir, "dashboard_views"), rows_for(spark, base_dir), "resolution_hours", (0.5, 0.9))
    return found.select("view_id", "n", F.col("quantiles")[0].alias("p50_hours"), F.col("quantiles")[1].alias("p90_hours"))


# --- reference SQL (DuckDB), for the default selection: monthly grain, no filters ------------

_M = "FROM gold_cube WHERE is_lifetime = 0"
DASHBOARD_FACETS_SQL = with_layers(" UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS facet, CAST({c} AS VARCHAR) AS value {_M}"
    for c in ("year", "month", "category", "channel", "status")))
DASHBOARD_YEARLY_TREND_SQL = with_layers(f"SELECT year, sum(total_requests) AS total {_M} GROUP BY year")
DASHBOARD_MONTHLY_TREND_SQL = with_layers(f"SELECT month_start, sum(total_requests) AS total {_M} GROUP BY month_start")
DASHBOARD_HEADLINE_KPIS_SQL = with_layers(f"""
SELECT CAST(coalesce(sum(total_requests), 0) AS BIGINT) AS total_requests, avg(closure_rate) AS closure_rate,
       avg(sla_breach_rate) AS sla_breach_rate, avg(avg_resolution_hours) AS avg_resolution_hours,
       avg(avg_satisfaction) AS avg_satisfaction {_M}""")
DASHBOARD_OFFICE_LOCATION_SLICE_SQL = DASHBOARD_HEADLINE_KPIS_SQL
DASHBOARD_CATEGORY_BREAKDOWN_SQL = with_layers(
    f"SELECT category, sum(total_requests) AS total, avg(sla_breach_rate) AS sla {_M} GROUP BY category")
DASHBOARD_CHANNEL_BREAKDOWN_SQL = with_layers(
    f"SELECT channel, sum(total_requests) AS total, avg(sla_breach_rate) AS sla {_M} GROUP BY channel")
_PREVIEW_COLS = ", ".join(c for c in S.PREVIEW_ORDER if c not in ("year", "month"))
DASHBOARD_SUMMARY_PREVIEW_SQL = with_layers(f"""
SELECT * REPLACE (CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month) FROM (
  SELECT * {_M} ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in S.PREVIEW_ORDER)} LIMIT 200)""")
FILTERED_CSV_EXPORT_SQL = with_layers(f"SELECT * {_M}")
_DATED = "FROM gold_rows WHERE created_at IS NOT NULL"
WEIGHTED_HEADLINE_KPIS_SQL = with_layers(f"""
SELECT count(request_id) AS total_requests,
       count(*) FILTER (WHERE status = 'cerrado') / nullif(count(request_id), 0) AS closure_rate,
       count(*) FILTER (WHERE resolution_hours > 72) / nullif(count(request_id), 0) AS sla_breach_rate,
       avg(resolution_hours) AS avg_resolution_hours, avg(satisfaction_rating) AS avg_satisfaction {_DATED}""")
WEIGHTED_BREAKDOWNS_SQL = with_layers(" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, count(*) AS total, "
    f"count(*) FILTER (WHERE resolution_hours > 72) / count(*) AS sla_breach_rate {_DATED} AND request_id IS NOT NULL GROUP BY {d}"
    for d in ("category", "channel")))
MONTHLY_RATE_TREND_SQL = with_layers(f"""
SELECT month_start, sum(total_requests) AS total_requests, sum(closed_requests) / nullif(sum(total_requests), 0) AS closure_rate,
       sum(sla_breach_count) / nullif(sum(total_requests), 0) AS sla_breach_rate {_M} GROUP BY month_start""")
GEO_RANKING_SQL = with_layers(" UNION ALL ".join(
    f"SELECT '{lvl}' AS level, {cols}, total_requests, CAST(rank() OVER (ORDER BY total_requests DESC) AS INTEGER) AS rank "
    f"FROM (SELECT {keys}, sum(total_requests) AS total_requests FROM gold_cube WHERE is_lifetime = 1 GROUP BY {keys})"
    for lvl, keys, cols in (
        ("department", "department", "department, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS district"),
        ("province", "department, province", "department, province, CAST(NULL AS VARCHAR) AS district"),
        ("district", "department, province, district", "department, province, district"))))
BACKLOG_MATRIX_SQL = with_layers("""
SELECT priority, """ + ", ".join(
    f"CAST(coalesce(sum(total_requests) FILTER (WHERE status = '{s}'), 0) AS BIGINT) AS {s}"
    for s in ("abierto", "en_proceso", "cerrado", "anulado")) + """,
       CAST(coalesce(sum(total_requests) FILTER (WHERE status IS NULL OR status NOT IN ('abierto', 'en_proceso', 'cerrado', 'anulado')), 0) AS BIGINT) AS other_status,
       CAST(coalesce(sum(total_requests), 0) AS BIGINT) AS total
FROM gold_cube WHERE is_lifetime = 1 GROUP BY priority""")


def _view_match(alias: str, year: str, month: str) -> str:
    conds = [f"(v.lifetime OR len(coalesce(v.years, [])) = 0 OR list_contains(v.years, {year}))",
             f"(v.lifetime OR len(coalesce(v.months, [])) = 0 OR list_contains(v.months, {month}))"]
    for col, lst in (("category", "categories"), ("channel", "channels"), ("status", "statuses"),
                     ("office_id", "office_ids"), ("department", "departments")):
        conds.append(f"(len(coalesce(v.{lst}, [])) = 0 OR list_contains(v.{lst}, {alias}.{col}))")
    return " AND ".join(conds)


DASHBOARD_VIEW_BATCH_KPIS_SQL = with_layers(f"""
SELECT v.view_id, CAST(coalesce(sum(g.total_requests), 0) AS BIGINT) AS total_requests, avg(g.closure_rate) AS closure_rate,
       avg(g.sla_breach_rate) AS sla_breach_rate, avg(g.avg_resolution_hours) AS avg_resolution_hours,
       avg(g.avg_satisfaction) AS avg_satisfaction
FROM dashboard_views v LEFT JOIN gold_cube g ON g.is_lifetime = CAST(v.lifetime AS INTEGER) AND {_view_match('g', 'g.year', 'g.month')}
WHERE NOT v.weighted GROUP BY v.view_id
UNION ALL
SELECT v.view_id, count(r.request_id) AS total_requests,
       count(r.request_id) FILTER (WHERE r.status = 'cerrado') / nullif(count(r.request_id), 0) AS closure_rate,
       count(r.request_id) FILTER (WHERE r.resolution_hours > 72) / nullif(count(r.request_id), 0) AS sla_breach_rate,
       avg(r.resolution_hours) AS avg_resolution_hours, avg(r.satisfaction_rating) AS avg_satisfaction
FROM dashboard_views v LEFT JOIN gold_rows r ON (v.lifetime OR r.created_at IS NOT NULL)
     AND {_view_match('r', 'year(r.created_at)', 'month(r.created_at)')}
WHERE v.weighted GROUP BY v.view_id""")
DASHBOARD_VIEW_BATCH_TRENDS_SQL = with_layers(f"""
SELECT v.view_id, g.month_start, sum(g.total_requests) AS total
FROM dashboard_views v JOIN gold_cube g ON g.is_lifetime = 0 AND {_view_match('g', 'g.year', 'g.month')}
GROUP BY v.view_id, g.month_start""")
