"""Queries without a fixed result: approximate quantiles checked against their rank-error bound
by brute force, and the rows dropped by deduplication reconciled with Silver."""

import math

from pyspark.sql import functions as F

from qualcube.plans import gold, service_requests as sr, silver
from qualcube.plans.inputs import bronze_requests, silver_offices
from tests.helpers import OFFICES, bronze


def within_rank_bound(sorted_values, q, reported, err=0.01):
    n = len(sorted_values)
    lo = max(1, math.floor((q - err) * n))
    hi = min(n, math.ceil((q + err) * n))
    return sorted_values[lo - 1] <= reported <= sorted_values[hi - 1]


def test_approx_iqr_quartiles_within_bound(spark, small):
    got = {r["column_name"]: r for r in silver.approx_iqr_outliers(spark, small).collect()}
    s = silver.stored_silver(spark, small)
    for c in ("resolution_hours", "cost_soles", "satisfaction_rating"):
        values = sorted(r[0] for r in s.where(F.col(c).isNotNull()).select(c).collect())
        r = got[c]
        assert r["n_values"] == len(values)
        assert within_rank_bound(values, 0.25, r["q1"]) and within_rank_bound(values, 0.75, r["q3"])
        iqr = r["q3"] - r["q1"]
        want = 0 if iqr == 0 else sum(v < r["q1"] - 1.5 * iqr or v > r["q3"] + 1.5 * iqr for v in values)
        assert r["n_outliers"] == want


def test_approx_monthly_quantiles_within_bound(spark, small):
    got = gold.approx_monthly_resolution_quantiles(spark, small).collect()
    rows = gold.rows_for(spark, small).where(F.col("created_at").isNotNull() & F.col("resolution_hours").isNotNull())
    groups = {}
    for r in rows.select(F.trunc("created_at", "month").alias("m"), "office_id", "resolution_hours").collect():
        groups.setdefault((r["m"], r["office_id"]), []).append(r["resolution_hours"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["month_start"], r["office_id"])])
        assert r["n"] == len(values)
        assert within_rank_bound(values, 0.5, r["p50_hours"]) and within_rank_bound(values, 0.9, r["p90_hours"])


def test_dropped_rows_reconcile_with_silver(spark, small):
    dropped = silver.dedup_dropped_rows(spark, small)
    tagged = sr.tag_requests(bronze_requests(spark, small), silver_offices(spark, small))
    valid = tagged.where(~F.col("_discard"))
    state = silver.stored_silver_state(spark, small)
    # valid lines = winners + losers + second loads of a winning line
    repeats = valid.groupBy(*sr.LINEAGE).count().where(F.col("count") > 1).join(
        state.select(*sr.LINEAGE), list(sr.LINEAGE), "left_semi").agg(F.sum(F.col("count") - 1)).first()[0] or 0
    assert valid.count() == state.count() + dropped.count() + repeats
    winners = {(r["request_id"], r["source_file"], r["line_no"]) for r in state.select("request_id", *sr.LINEAGE).collect()}
    for r in dropped.select("request_id", "winner_source_file", "winner_line_no", "source_file", "line_no").collect():
        assert (r["request_id"], r["winner_source_file"], r["winner_line_no"]) in winners
        assert (r["source_file"], r["line_no"]) != (r["winner_source_file"], r["winner_line_no"])


def test_dropped_rows_are_cleaned_once(spark, tmp_path):
    landed = bronze(spark, [{"request_id": "REQ-00000000001"}, {"request_id": "REQ-00000000001", "created_at": "2024-03-11"}])
    landed.write.parquet(f"{tmp_path}/service_requests.parquet")
    spark.createDataFrame(OFFICES, list(sr.OFFICE_COLUMNS)).write.parquet(f"{tmp_path}/offices.parquet")
    dropped = silver.dedup_dropped_rows(spark, str(tmp_path))
    assert [(r.line_no, r.winner_line_no) for r in dropped.collect()] == [(1, 2)]
    # Both sides of the join read the cleaned rows, neither cleans the landed ones again.
    assert not [f for f in dropped.inputFiles() if "service_requests" in f]
