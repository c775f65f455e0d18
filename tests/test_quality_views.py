"""Quality views without a fixed layout, reconciled with the quality log and the layers."""

from pyspark.sql import functions as F

from qualcube.plans import service_requests as sr, silver
from qualcube.plans.inputs import bronze_requests, silver_offices


def test_monthly_trend_and_office_scorecard_add_up_to_the_log(spark, small):
    log = {r["name"]: r["value"] for r in silver.silver_quality_log(spark, small).collect()}
    trend = silver.monthly_quality_trend(spark, small)
    t = trend.agg(F.sum("raw_rows"), F.sum("discarded_rows"), F.sum("channel_allowed"), F.sum("required_fields")).first()
    assert list(t) == [log["total_records"], log["discarded_records"], log["channel_allowed"], log["required_fields"]]
    assert trend.where((F.col("discard_rate") < 0) | (F.col("discard_rate") > 1)).count() == 0
    card = silver.office_quality_scorecard(spark, small)
    c = card.agg(F.sum("raw_rows"), F.sum("valid_rows"), F.sum("discarded_rows")).first()
    assert list(c) == [log["total_records"], log["valid_records"], log["discarded_records"]]
    assert card.where(F.col("known_office") & F.col("office_id").isNull()).count() == 0


def test_quality_report_counts(spark, small):
    rep = {(r["table_name"], r["metric"], r["column_name"]): r for r in silver.silver_quality_report(spark, small).collect()}
    bronze = bronze_requests(spark, small)
    s = silver.stored_silver(spark, small)
    assert rep[("solicitudes", "rows_raw", None)]["count"] == bronze.count()
    assert rep[("solicitudes", "rows_clean", None)]["count"] == s.count()
    assert rep[("solicitudes", "duplicate_request_id_clean", "request_id")]["count"] == 0
    nulls = rep[("solicitudes", "nulls_clean", "contact_phone")]
    assert nulls["count"] == s.where(F.col("contact_phone").isNull()).count()
    assert abs(nulls["fraction"] - nulls["count"] / s.count()) < 1e-12
    assert rep[("oficinas", "rows_clean", None)]["count"] == silver_offices(spark, small).count()
    assert rep[("oficinas", "duplicate_office_id_clean", "office_id")]["count"] == 0
    missing_phone = bronze.where(F.length(F.regexp_replace(F.coalesce("contact_phone", F.lit("")), r"(?U)\D", "")) != 9).count()
    assert rep[("solicitudes", "invalid_phone_raw", "contact_phone")]["count"] == missing_phone
    assert set(sr.OFFICE_COLUMNS) == {k[2] for k in rep if k[:2] == ("oficinas", "nulls_clean")}
