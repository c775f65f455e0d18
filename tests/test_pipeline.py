"""Invariants of the full pipeline on the small tables."""

from pyspark.sql import functions as F

from qualcube.operators import rules as R
from qualcube.plans import gold, service_requests as sr, silver
from qualcube.plans.inputs import bronze_requests, silver_offices


def test_log_adds_up_and_silver_keys_are_unique(spark, small):
    tagged = sr.tag_requests(bronze_requests(spark, small), silver_offices(spark, small))
    log = {r["name"]: r["value"] for r in R.quality_log(tagged, sr.request_rules()).collect()}
    assert log["valid_records"] + log["discarded_records"] == log["total_records"]
    assert log["total_records"] == bronze_requests(spark, small).count()
    s = sr.silver_requests(sr.silver_state(tagged))
    assert s.count() == s.select("request_id").distinct().count()


def test_layers_reconcile(spark, small):
    r = gold.layer_reconciliation(spark, small).first()
    assert r["ids_unique"] and r["lifetime_matches"] and r["monthly_matches"]


def test_silver_is_stable_under_repartitioning(spark, small):
    b = bronze_requests(spark, small)
    off = silver_offices(spark, small)
    a = sr.silver_requests(sr.silver_state(sr.tag_requests(b, off)))
    c = sr.silver_requests(sr.silver_state(sr.tag_requests(b.repartition(7, "line_no"), off)))
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_quarantine_holds_every_discarded_row(spark, small):
    q = silver.rejected_requests_quarantine(spark, small)
    log = {r["name"]: r["value"] for r in silver.silver_quality_log(spark, small).collect()}
    assert q.count() == log["discarded_records"]
    assert q.where(F.size("failed_rules") == 0).count() == 0
