"""Reviews of how requests end, come back and change: closure curves, repeat contacts, restated figures, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualcube.operators.dedup import row_completeness
from qualcube.plans import service_requests as sr
from qualcube.plans.inputs import bronze_requests, landed_requests, silver_offices
from qualcube.plans.silver import stored_silver
from qualcube.plans.sqltext import with_layers


def closure_curve(silver: DataFrame, today) -> DataFrame:
    """Per category and day on which requests close: how many were ``at_risk`` (not ended before that day), how many
    ``closed``, and the share still open afterwards (the Kaplan-Meier estimate).

    Cancelled requests leave on their close date and pending ones on ``today``, neither by closing. Requests whose
    duration is unknown or negative don't count. Windows only order the days of a category, not its requests."""
    end = F.when(F.col("status").isin("cerrado", "anulado"), F.col("closed_at")).when(F.col("status").isin("abierto", "en_proceso"), today)
    days = silver.select("category", F.datediff(end, "created_at").alias("day"), (F.col("status") == "cerrado").alias("closes")) \
        .where("day >= 0").groupBy("category", "day").agg(F.count("*").alias("ended"), F.count_if("closes").alias("closed"))
    by_day = Window.partitionBy("category").orderBy("day")
    risk = days.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("closed > 0")
    still = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return risk.select("category", "day", "at_risk", "closed", still.alias("open_share"))


def category_closure_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requests still open after each number of days, per category, as of the latest load."""
    today = landed_requests(spark, base_dir).agg(F.to_date(F.max("ingested_at"))).scalar()
    return closure_curve(stored_silver(spark, base_dir), today)


def repeat_contacts(silver: DataFrame, window: int = 30) -> DataFrame:
    """Per category and month: requests of known citizens, and those followed by another of the same citizen and
    category within ``window`` days (on the same day, the one with the greater id follows).

    Of a day's requests all but the last are followed that day, and the last one by the next day with any. So a
    citizen's days are ordered, which the calendar bounds, not their requests."""
    days = silver.where("citizen_id is not null").groupBy("citizen_id", "category", "created_at").agg(F.count("*").alias("n"))
    following = F.lead("created_at").over(Window.partitionBy("citizen_id", "category").orderBy("created_at"))
    soon = F.coalesce(F.datediff(following, "created_at") <= window, F.lit(False)).cast("long")
    followed = F.when(F.col("created_at").isNotNull(), F.col("n") - 1 + soon).otherwise(0)
    months = days.select("category", F.trunc("created_at", "month").alias("month_start"), "n", followed.alias("followed")) \
        .groupBy("category", "month_start").agg(F.sum("n").alias("total_requests"), F.sum("followed").alias("repeated_requests"))
    return months.withColumn("repeat_rate", F.col("repeated_requests") / F.col("total_requests"))


def repeat_contact_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requests after which the citizen came back with the same kind of matter within 30 days."""
    return repeat_contacts(stored_silver(spark, base_dir))


def restatements(valid: DataFrame, last) -> DataFrame:
    """Monthly figures as they stood at the end of every month up to that of the date ``last``.

    ``valid`` holds every valid landed row. A request's best row so far changes only when a better one arrives, so
    each change is booked once, in the month it arrived: the new state in, the old one out. Running totals of
    these bookings give all month ends without rebuilding Silver for any."""
    counts = ("total_requests", "closed_requests", "sla_breach_count")
    state = F.struct(
        F.trunc("created_at", "month").alias("month_start"), F.lit(1).alias(counts[0]), F.coalesce(F.col("status") == "cerrado", F.lit(False)).cast("int").alias(counts[1]),
        F.coalesce(F.col("resolution_hours") > sr.KPIS.sla_hours, F.lit(False)).cast("int").alias(counts[2]))
    rank = F.struct(F.col("created_at"), row_completeness(sr.REQUEST_COLUMNS).alias("complete"), *sr.FILE_ORDER, state.alias("state"))
    best = valid.groupBy("request_id", F.trunc("ingested_at", "month").alias("arrived")).agg(F.max(rank).alias("best"))
    months = Window.partitionBy("request_id").orderBy("arrived")
    known = best.withColumn("now", F.max("best").over(months.rowsBetween(Window.unboundedPreceding, 0))["state"])
    known = known.select("arrived", "now", F.lag("now").over(months).alias("before"))
    booked = lambda s, sign: F.struct(F.col(s)["month_start"].alias("month_start"), *[(F.col(s)[c] * sign).alias(c) for c in counts])
    moves = known.select("arrived", F.inline(F.array(booked("now", 1), booked("before", -1)))).where("month_start is not null") \
        .groupBy("month_start", "arrived").agg(*[F.sum(c).alias(c) for c in counts])
    calendar = moves.groupBy("month_start").agg(F.min("arrived").alias("since")).select(
        "month_start", F.explode(F.sequence("since", F.trunc(last, "month"), F.expr("interval 1 month"))).alias("arrived"))
    so_far = Window.partitionBy("month_start").orderBy("arrived").rowsBetween(Window.unboundedPreceding, 0)
    figures = calendar.join(moves, ["month_start", "arrived"], "left").select(
        F.last_day("arrived").alias("as_of"), "month_start", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in counts])
    return figures.where("total_requests > 0")


def monthly_kpi_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's requests, closures and SLA breaches as known at every later month end."""
    tagged = sr.tag_requests(bronze_requests(spark, base_dir), silver_offices(spark, base_dir))
    return restatements(sr.valid_requests(tagged), landed_requests(spark, base_dir).agg(F.to_date(F.max("ingested_at"))).scalar())


def demand_forecast(silver: DataFrame, first: str, months: int = 6) -> DataFrame:
    """Requests to expect per category in each of up to twelve ``months`` from the month start ``first`` on, beside the
    true number and that of a year earlier.

    A month's requests of the year before, over all categories, are shared out by each category's part of the last
    twelve months. Pooling keeps the season and drops the chance of single months. Only requests created before
    ``first`` count, and only categories that had any; those without one in the last twelve months get 0."""
    start = F.lit(first).cast("date")
    counts = silver.where("created_at is not null").groupBy(F.struct("category").alias("of"), F.trunc("created_at", "month").alias("month")).agg(F.count("*").alias("n"))
    past = counts.where(F.col("month") < start)
    year = past.where(F.col("month") >= F.add_months(start, -12))
    shares = past.groupBy("of").agg(F.sum(F.when(F.col("month") >= F.add_months(start, -12), F.col("n")).otherwise(0)).alias("year"))
    ahead = shares.select("of", "year", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(start, i))).alias("month_start"))
    season = year.groupBy(F.add_months("month", 12).alias("month_start")).agg(F.sum("n").alias("season"))
    earlier = year.select("of", F.add_months("month", 12).alias("month_start"), F.col("n").alias("last_year"))
    actual = counts.where(F.col("month") >= start).select("of", F.col("month").alias("month_start"), F.col("n").alias("actual"))
    joined = ahead.join(season, "month_start", "left").join(earlier, ["of", "month_start"], "left").join(actual, ["of", "month_start"], "left")
    total = year.agg(F.sum("n")).scalar()
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return joined.select(
        "of.category", "month_start", F.coalesce(F.try_divide(F.col("season").cast("double") * F.col("year"), total), F.lit(0.0)).alias("forecast_requests"),
        count("actual").alias("actual_requests"), count("last_year").alias("last_year_requests"))


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly requests to expect per category in the second half of 2025, with what really came."""
    return demand_forecast(stored_silver(spark, base_dir), "2025-07-01")


# --- reference SQL (DuckDB) -------------------------------------------------------------------

CATEGORY_CLOSURE_CURVE_SQL = with_layers("""
SELECT category, day, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY day) AS open_share FROM (
  SELECT category, CAST(day AS INTEGER) AS day, CAST(sum(ended) OVER (PARTITION BY category ORDER BY day DESC) AS BIGINT) AS at_risk, closed FROM (
    SELECT category, date_diff('day', created_at, ended_at) AS day, count(*) AS ended, count(*) FILTER (WHERE status = 'cerrado') AS closed
    FROM (SELECT *, CASE WHEN status IN ('cerrado', 'anulado') THEN CAST(closed_at AS DATE)
                         ELSE (SELECT CAST(max(ingested_at) AS DATE) FROM service_requests) END AS ended_at FROM silver)
    WHERE ended_at >= created_at GROUP BY ALL)) WHERE closed > 0""")
REPEAT_CONTACT_RATES_SQL = with_layers("""
SELECT category, CAST(date_trunc('month', created_at) AS DATE) AS month_start, count(*) AS total_requests,
       CAST(sum(CAST(repeated AS INTEGER)) AS BIGINT) AS repeated_requests, avg(CAST(repeated AS INTEGER)) AS repeat_rate
FROM (SELECT a.category, a.created_at, EXISTS (
        SELECT 1 FROM silver b WHERE b.citizen_id = a.citizen_id AND b.category IS NOT DISTINCT FROM a.category
          AND ((b.created_at > a.created_at AND date_diff('day', a.created_at, b.created_at) <= 30)
               OR (b.created_at = a.created_at AND b.request_id > a.request_id))) AS repeated
      FROM silver a WHERE a.citizen_id IS NOT NULL) GROUP BY ALL""")
