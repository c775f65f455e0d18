"""The operators know no column names of the service-request workload: run them on another
schema (the shared event log) and check them against direct computations."""

import duckdb
import pytest
from pyspark.sql import functions as F

from qualcube.operators import rules as R
from qualcube.operators.cube import KpiSpec, kpi_aggregate
from qualcube.operators.dedup import keep_best, keep_first
from qualcube.operators.profiling import duplicate_count, iqr_outliers, null_profile, value_distribution


@pytest.fixture(scope="module")
def events(spark, small):
    return spark.read.parquet(f"{small}/events.parquet")


def test_keep_best_and_first_per_user(spark, events, small):
    last = {r["user_id"]: r["event_id"] for r in keep_best(events, "user_id", [F.col("ts"), F.col("event_id")]).collect()}
    first = {r["user_id"]: r["event_id"] for r in keep_first(events, "user_id", [F.col("ts"), F.col("event_id")]).collect()}
    p = f"{small}/events.parquet"
    want_last = dict(duckdb.sql(f"SELECT user_id, arg_max(event_id, (ts, event_id)) FROM '{p}' GROUP BY 1").fetchall())
    want_first = dict(duckdb.sql(f"SELECT user_id, arg_min(event_id, (ts, event_id)) FROM '{p}' GROUP BY 1").fetchall())
    assert last == want_last and first == want_first


def test_profiles_and_rules_on_events(spark, events, small):
    p = f"{small}/events.parquet"
    prof = {r["column_name"]: r["nulls"] for r in null_profile(events).collect()}
    assert prof["value"] == duckdb.sql(f"SELECT count(*) FILTER (WHERE value IS NULL) FROM '{p}'").fetchall()[0][0]
    dist = {r["value"]: r["n"] for r in value_distribution(events, ["event_type"]).collect()}
    assert dist == dict(duckdb.sql(f"SELECT event_type, count(*) FROM '{p}' GROUP BY 1").fetchall())
    assert events.agg(duplicate_count("user_id")).first()[0] == events.count() - events.select("user_id").distinct().count()
    rules = [R.in_range("value_range", "value", 0, 1000), R.one_of("known_type", "event_type", ["signup", "purchase"]),
             R.unique("event_id_unique", "event_id")]
    log = {r["name"]: r["value"] for r in R.quality_log(R.tag_violations(events, rules), rules).collect()}
    want = duckdb.sql(f"""SELECT count(*) FILTER (WHERE value IS NOT NULL AND NOT value BETWEEN 0 AND 1000),
        count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('signup', 'purchase')),
        count(*) - count(DISTINCT ROW(event_id)) FROM '{p}'""").fetchall()[0]
    assert (log["value_range"], log["known_type"], log["event_id_unique"]) == want
    q = iqr_outliers(events, ["value"]).first()
    w = duckdb.sql(f"SELECT quantile_cont(value, 0.25), quantile_cont(value, 0.75) FROM '{p}'").fetchall()[0]
    assert q["q1"] == pytest.approx(w[0]) and q["q3"] == pytest.approx(w[1])


def test_kpi_aggregate_on_another_schema(spark, events):
    spec = KpiSpec(id_col="event_id", status="event_type", priority="event_type", hours="value", rating="value",
                   cost="value", date_col="ts", closed_values=("purchase",), open_values=("signup",), sla_hours=100.0)
    agg = {r["user_id"]: r for r in kpi_aggregate(events, ["user_id"], spec).collect()}
    direct = {r["user_id"]: r for r in events.groupBy("user_id").agg(
        F.count("event_id").alias("n"), F.count_if(F.col("event_type") == "purchase").alias("c"),
        F.count_if(F.col("value") > 100).alias("b")).collect()}
    assert agg.keys() == direct.keys()
    for k, r in agg.items():
        assert (r["total_requests"], r["closed_requests"], r["sla_breach_count"]) == (direct[k]["n"], direct[k]["c"], direct[k]["b"])
