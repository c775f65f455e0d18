"""Row-level edge cases of the Silver build, each a change to one made-up valid request."""

import datetime as dt

import pytest

from qualcube.operators import rules as R
from qualcube.plans import service_requests as sr
from tests.helpers import FOUR_DIGIT_IDS, bronze, offices

CASES = {
    "status_typo": {"status": "\t CERRRADO "},
    "priority_upper_none": {"priority": "NONE"},
    "priority_na": {"priority": "N/A"},
    "channel_upper_none": {"channel": "NONE"},
    "channel_null_word": {"channel": "null"},
    "hours_empty": {"resolution_hours": ""},
    "hours_text": {"resolution_hours": "abc"},
    "hours_nan": {"resolution_hours": "NAN"},
    "hours_negative": {"resolution_hours": "-5"},
    "closed_same_day_earlier": {"closed_at": "2024-03-10T08:00:00"},
    "closed_day_before": {"closed_at": "2024-03-09T08:00:00"},
    "closed_day_before_open": {"closed_at": "2024-03-09T08:00:00", "status": "abierto"},
    "hours_72": {"resolution_hours": "72"},
    "hours_73": {"resolution_hours": "73"},
    "impossible_created": {"created_at": "2024-02-30T10:00:00"},
    "rating_0": {"satisfaction_rating": "0"},
    "rating_6": {"satisfaction_rating": "6"},
    "rating_frac": {"satisfaction_rating": "4.5"},
    "lat_outside": {"latitude": "40", "longitude": "-77"},
    "phone_dashes": {"contact_phone": "912-345-678"},
    "phone_prefix": {"contact_phone": "+51 912-345-678"},
    "email_upper": {"contact_email": "A@b.pe"},
    "email_no_dot": {"contact_email": "a@b"},
    "email_space": {"contact_email": "a b@c.pe"},
    "office_unknown": {"office_id": "OF-777"},
    "category_empty": {"category": ""},
    "category_salud": {"category": "salud"},
    "category_otra": {"category": "otra"},
    "category_desconocida": {"category": "desconocida"},
    "cost_negative": {"cost_soles": "-12.5"},
}
BAD_IDS = {"id_lower": "req-0001", "id_long": "REQ-12345"}


@pytest.fixture(scope="module")
def built(spark):
    rows = []
    for i, (name, change) in enumerate(CASES.items()):
        rows.append({**change, "request_id": f"REQ-{i + 1:04d}", "citizen_id": name})
    for name, rid in BAD_IDS.items():
        rows.append({"request_id": rid, "citizen_id": name})
    b = bronze(spark, rows)
    off = offices(spark)
    tagged = sr.tag_requests(b, off, FOUR_DIGIT_IDS).cache()
    silver = sr.silver_requests(sr.silver_state(tagged))
    by_name = {r["citizen_id"]: r for r in silver.collect()}
    failed = {r["citizen_id"]: set(r["failed_rules"]) for r in tagged.select("citizen_id", "failed_rules").collect()}
    gold = {r["citizen_id"]: r for r in sr.gold_rows(silver, off).collect()}
    return by_name, failed, gold


def test_text_cleaning(built):
    s, failed, _ = built
    assert s["status_typo"]["status"] == "cerrado"
    assert s["priority_upper_none"]["priority"] is None
    assert s["priority_na"]["priority"] == "n/a"
    assert "channel_upper_none" not in s and "channel_allowed" in failed["channel_upper_none"]
    assert s["channel_null_word"]["channel"] is None


def test_hours(built):
    s, failed, _ = built
    for name in ("hours_empty", "hours_text", "hours_nan"):
        assert s[name]["resolution_hours"] == 54.0, name
    assert s["hours_negative"]["resolution_hours"] == 48.0
    assert s["closed_same_day_earlier"]["resolution_hours"] == 0.0
    assert "closed_day_before" not in s and "closed_after_created" in failed["closed_day_before"]
    row = s["closed_day_before_open"]
    assert row["closed_at"] == dt.date(2024, 3, 9) and row["resolution_hours"] is None
    assert "resolution_hours_coherent" not in failed["hours_72"]
    assert "resolution_hours_coherent" in failed["hours_73"]
    assert s["hours_72"]["resolution_hours"] == 72.0 and s["hours_73"]["resolution_hours"] == 73.0


def test_dates_ranges_and_contacts(built):
    s, failed, _ = built
    assert "impossible_created" not in s and "required_fields" in failed["impossible_created"]
    assert s["rating_0"]["satisfaction_rating"] is None
    assert s["rating_6"]["satisfaction_rating"] is None
    assert s["rating_frac"]["satisfaction_rating"] == 4.5
    assert s["lat_outside"]["latitude"] is None and s["lat_outside"]["longitude"] == -77.0
    assert s["phone_dashes"]["contact_phone"] == "912345678"
    assert s["phone_prefix"]["contact_phone"] is None
    assert s["email_upper"]["contact_email"] == "A@b.pe"
    assert s["email_no_dot"]["contact_email"] is None
    assert s["email_space"]["contact_email"] is None


def test_references(built):
    s, failed, _ = built
    assert "office_unknown" not in s and "required_fields" in failed["office_unknown"]
    assert {"category_in_oficinas", "required_fields"} <= failed["category_empty"]
    assert "category_salud" in s and "category_otra" in s
    assert "category_desconocida" not in s
    assert "id_lower" not in s and "request_id_pattern" in failed["id_lower"]
    assert "id_long" not in s and "request_id_pattern" in failed["id_long"]


def test_gold_normalization(built):
    s, _, gold = built
    assert s["cost_negative"]["cost_soles"] == -12.5
    assert gold["cost_negative"]["cost_soles"] == 12.5
    assert gold["priority_upper_none"]["priority"] == "desconocido"
    assert gold["status_typo"]["office_name"] == "Water and Drains"


def test_rules_that_cleaning_preempts_fire_on_raw_values(spark):
    rules = [R.in_range("r", "x", 1, 5), R.in_range("lat", "y", -90, 90), R.digit_count("p", "z", 9),
             R.matches("e", "w", r"^[^@\s]+@[^@\s]+\.[^@\s]+$")]
    df = spark.createDataFrame([(9.0, 95.0, "12345", "a@b"), (None, None, None, None), (3.0, 10.0, "912345678", "a@b.pe")],
                               "x double, y double, z string, w string")
    log = {r["name"]: r["value"] for r in R.quality_log(R.tag_violations(df, rules), rules).collect()}
    assert log == {"total_records": 3, "valid_records": 2, "discarded_records": 1, "r": 1, "lat": 1, "p": 1, "e": 1}


def test_deduplication_order(spark):
    rows = [
        # same id and day; the earlier time has more fields and wins
        {"request_id": "REQ-0100", "created_at": "2024-03-10T08:00:00", "citizen_id": "fuller"},
        {"request_id": "REQ-0100", "created_at": "2024-03-10T09:00:00", "citizen_id": "", "subcategory": ""},
        # same id, day and completeness: the later line wins
        {"request_id": "REQ-0200", "citizen_id": "first"},
        {"request_id": "REQ-0200", "citizen_id": "second"},
        # the newer row is invalid (unlisted channel), so the older valid row stays
        {"request_id": "REQ-0300", "citizen_id": "older"},
        {"request_id": "REQ-0300", "created_at": "2024-04-01T10:00:00", "closed_at": "2024-04-02T10:00:00",
         "resolution_hours": "24", "channel": "fax", "citizen_id": "newer"},
        # a later creation date wins over completeness
        {"request_id": "REQ-0400", "citizen_id": "old_full"},
        {"request_id": "REQ-0400", "created_at": "2024-03-11T10:00:00", "closed_at": "", "resolution_hours": "",
         "citizen_id": "new_sparse", "subcategory": ""},
    ]
    silver = sr.silver_requests(sr.silver_state(sr.tag_requests(bronze(spark, rows), offices(spark), FOUR_DIGIT_IDS)))
    got = {r["request_id"]: r["citizen_id"] for r in silver.collect()}
    assert got == {"REQ-0100": "fuller", "REQ-0200": "second", "REQ-0300": "older", "REQ-0400": "new_sparse"}


def test_documented_options(spark):
    rows = [
        {"request_id": "REQ-0001", "closed_at": "2024-03-09T08:00:00", "status": "abierto"},
        # open for 54 hours, over three days
        {"request_id": "REQ-0002", "contact_phone": "+51 912-345-678", "resolution_hours": "54"},
        {"request_id": "REQ-0003", "resolution_hours": "50"},
    ]
    opts = sr.SilverOptions(id_pattern=r"^REQ-[0-9]{4}$", null_inverted_end=True, coherence_tolerance=1.0,
                            coherence_discards=True, coherence_exact=True, phone_strip_prefix="51")
    silver = {r["request_id"]: r for r in sr.silver_requests(sr.silver_state(
        sr.tag_requests(bronze(spark, rows), offices(spark), opts))).collect()}
    assert silver["REQ-0001"]["closed_at"] is None
    assert silver["REQ-0002"]["contact_phone"] == "912345678"
    assert "REQ-0003" not in silver
