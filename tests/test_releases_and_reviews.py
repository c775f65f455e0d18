"""Guarded publishing, suggested keys, quantiles of stored views, restated figures and open data."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from qualcube.operators.similar_keys import nearest_keys
from qualcube.plans import open_data, reviews, silver
from qualcube.plans.inputs import bronze_requests, silver_offices


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_keys_equal_a_search_of_all_pairs(spark):
    known = ["OF-0001", "OF-0002", "OF-0010", "of-0300", "Of-0301", "Z", "", "a" * 26, None, "OF-0001"]
    unknown = ["of-0002", "OF-0302", "OF0010", "FO-0001", "OF-99999", "", "é", "a" * 25, "a" * 24, "b" * 300, "nothing alike", None]
    found = nearest_keys(spark.createDataFrame([(k, i) for i, k in enumerate(unknown)], "id string, n int"),
                         spark.createDataFrame([(k,) for k in known], "id string"), "id").collect()
    assert len(found) == len(unknown)
    for r in found:
        far = {k: edits(r.id.lower(), k.lower()) for k in known if k is not None} if r.id is not None else {}
        assert r.distance == min(far.values(), default=None)
        assert r.nearest == sorted(k for k, d in far.items() if d == r.distance)
    none = nearest_keys(spark.createDataFrame([("x",)], "id string"), spark.createDataFrame([(None,)], "id string"), "id").first()
    assert none.distance is None and none.nearest == []


def test_restated_figures_equal_silver_as_of_each_month_end(spark, small):
    found = defaultdict(dict)
    for r in reviews.monthly_kpi_restatements(spark, small).collect():
        found[r.as_of][r.month_start] = tuple(r)[2:]
    days = sorted(found)
    for as_of in (days[0], days[len(days) // 2], days[-1]):
        landed = bronze_requests(spark, small).where(F.to_date("ingested_at") <= F.lit(as_of))
        want = silver.build_silver(landed, silver_offices(spark, small)).groupBy(F.trunc("created_at", "month").alias("m")).agg(
            F.count("*"), F.count_if(F.col("status") == "cerrado"), F.count_if(F.col("resolution_hours") > 72))
        assert found[as_of] == {r.m: tuple(r)[1:] for r in want.collect()}


def test_open_data_hides_rare_descriptions(spark, tmp_path):
    # Made-up requests of made-up citizens; None is an unknown citizen.
    rows = [(f"c{i}", "d1", "p1", "t1") for i in range(3)] + [("c0", "d1", "p1", "t2"), ("c8", "d1", "p1", "t3"), ("c9", "d1", "p1", "t3"), (None, "d1", "p1", "t1")]
    rows += [("c1", "d2", "p2", None), ("c2", "d2", "p3", "t"), ("c3", "d3", None, None), ("c3", "d3", None, None)]
    table = spark.createDataFrame([("2024-03-05", "agua", "reclamo", *r[1:], r[0], "cerrado", 4.0) for r in rows],
                                  "created_at string, category string, request_type string, department string, province string, district string, "
                                  "citizen_id string, status string, satisfaction_rating double").withColumn("created_at", F.to_date("created_at"))
    got = sorted((tuple(r)[3:6] for r in open_data.released(table, str(tmp_path), 3).collect()), key=repr)
    # t2 and t3 share the province with three citizens between them; the rest is alike only without any place.
    assert got == sorted([("d1", "p1", "t1")] * 4 + [("d1", "p1", None)] * 3 + [(None, None, None)] * 4, key=repr)


def test_closures_and_repeat_contacts_by_hand(spark):
    # Made-up requests: days of closing, leaving or still pending on the 10th.
    rows = [("a", "x", "2024-01-01", "2024-01-02", "cerrado", "1"), ("a", "x", "2024-01-01", "2024-01-04", "cerrado", "2"), ("b", "x", "2024-01-08", None, "abierto", "3"),
            ("a", "x", "2024-01-31", None, "cerrado", "4"), ("a", None, "2024-03-05", "2024-03-01", "anulado", "5"), (None, "x", None, None, None, "6")]
    table = spark.createDataFrame(rows, "citizen_id string, category string, created_at string, closed_at string, status string, request_id string") \
        .withColumns({c: F.to_date(c) for c in ("created_at", "closed_at")})
    curve = [tuple(r) for r in reviews.closure_curve(table, F.lit("2024-01-10").cast("date")).orderBy("day").collect()]
    assert curve == [("x", 1, 3, 1, pytest.approx(2 / 3)), ("x", 3, 1, 1, 0.0)]
    again = {(r.category, str(r.month_start)): (r.total_requests, r.repeated_requests) for r in reviews.repeat_contacts(table).collect()}
    assert again == {("x", "2024-01-01"): (4, 2), (None, "2024-03-01"): (1, 0)}


def test_forecast_beats_last_year_and_ignores_what_came_later(spark, medium):
    table = silver.stored_silver(spark, medium)
    found = reviews.demand_forecast(table, "2025-07-01").collect()
    assert len(found) == 6 * table.where("created_at < '2025-07-01'").select("category").distinct().count()
    error = lambda column: sum(abs(r[column] - r.actual_requests) for r in found)
    assert error("forecast_requests") <= error("last_year_requests")
    forecasts = lambda rows: {(r.category, r.month_start): r.forecast_requests for r in rows}
    blind = reviews.demand_forecast(table.where("created_at < '2025-07-01'"), "2025-07-01").collect()
    assert forecasts(blind) == forecasts(found) and not any(r.actual_requests for r in blind)


def test_forecast_by_hand(spark):
    # Made-up requests: one category is new, one has stopped, one is unknown.
    days = [("a", "2024-07-03")] * 3 + [("a", "2025-01-05"), (None, "2024-07-09"), (None, "2025-07-30"), ("old", "2023-07-01"), ("new", "2025-07-02"), ("a", None)]
    table = spark.createDataFrame(days, "category string, created_at string").withColumn("created_at", F.to_date("created_at"))
    got = {(r.category, r.month_start.month): tuple(r)[2:] for r in reviews.demand_forecast(table, "2025-07-01", 2).collect()}
    assert got == {("a", 7): (3.2, 0, 3), ("a", 8): (0.0, 0, 0), (None, 7): (0.8, 1, 1), (None, 8): (0.0, 0, 0), ("old", 7): (0.0, 0, 0), ("old", 8): (0.0, 0, 0)}
    assert reviews.demand_forecast(table.limit(0), "2025-07-01").count() == 0
