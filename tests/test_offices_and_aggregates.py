import pytest
from pyspark.sql import functions as F

from qualcube.operators.cube import kpi_cube
from qualcube.operators.profiling import duplicate_count, iqr_outliers, null_profile
from qualcube.operators.serving import Selection, headline_kpis, weighted_headline
from qualcube.plans import service_requests as sr
from tests.helpers import OFFICES, offices


def test_office_golden_case(spark):
    off = {r["office_id"]: r for r in offices(spark).collect()}
    assert len(off) == 6
    assert off["OF-001"]["telefono_contacto"] == "0442103300"
    assert off["OF-040"]["telefono_contacto"] is None
    assert off["OF-040"]["email_contacto"] is None
    assert off["OF-040"]["categoria_principal"] == "otra"
    prof = {r["column_name"]: r for r in null_profile(offices(spark)).collect()}
    assert prof["telefono_contacto"]["nulls"] == 1
    assert prof["email_contacto"]["null_pct"] == pytest.approx(1 / 6)


def test_first_office_row_per_id_wins(spark):
    # made-up repeats: a second OF-001 and two rows without an id
    rows = OFFICES + [("OF-001", "Second", "salud", "5550009", "x@y.org"), (None, "No id A", "salud", "", ""),
                      ("NULL", "No id B", "salud", "", "")]
    off = offices(spark, rows).collect()
    names = {r["office_id"]: r["office_name"] for r in off}
    assert names["OF-001"] == "Water and Drains"
    assert names[None] == "No id A"
    assert len(off) == 7


def test_duplicates_count_null_keys_together(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), (None,)], "k string")
    assert df.agg(duplicate_count("k")).first()[0] == 3


def test_quantiles_and_outliers(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (100.0,)], "h double")
    q = df.agg(F.percentile("h", F.array(F.lit(0.5), F.lit(0.9)))).first()[0]
    assert q == pytest.approx([25.0, 79.0])
    r = iqr_outliers(df, ["h"]).first()
    assert (r["q1"], r["q3"], r["n_outliers"], r["n_values"]) == (17.5, 47.5, 1, 4)
    flat = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (99.0,)], "h double")
    assert iqr_outliers(flat, ["h"]).first()["n_outliers"] == 0
    empty = spark.createDataFrame([(None,)], "h double")
    e = iqr_outliers(empty, ["h"]).first()
    assert (e["n_values"], e["q1"], e["n_outliers"]) == (0, None, 0)


def _rows(spark, data):
    schema = ("request_id string, created_at date, status string, priority string, resolution_hours double, "
              "satisfaction_rating double, cost_soles double, category string")
    return spark.createDataFrame(data, schema)


def test_cube_grains_and_all_null_costs(spark):
    import datetime as dt
    rows = _rows(spark, [
        ("R1", dt.date(2024, 1, 5), "cerrado", "alta", 10.0, 5.0, None, "a"),
        ("R2", dt.date(2024, 1, 6), "cerrado", "alta", 100.0, 3.0, None, "a"),
        ("R3", None, "abierto", "baja", None, None, None, "a"),  # undated: lifetime grain only
    ])
    cube = {(r["is_lifetime"], r["status"]): r for r in kpi_cube(rows, ["category", "status", "priority"]).collect()}
    assert len(cube) == 3 + 0 and (0, "abierto") not in cube
    m = cube[(0, "cerrado")]
    assert m["total_requests"] == 2 and m["total_cost_soles"] == 0.0 and m["avg_cost_soles"] is None
    assert m["median_resolution_hours"] == 55.0 and m["sla_breach_count"] == 1 and m["closed_within_sla_count"] == 1
    assert m["closure_rate"] == 1.0 and m["closed_within_sla_rate"] == 0.5 and m["high_satisfaction_count"] == 1
    life = cube[(1, "abierto")]
    assert (life["year"], life["month"], life["month_start"]) == (0, 0, None)
    assert life["total_requests"] == 1 and life["open_requests"] == 1


def test_weighted_and_unweighted_headline(spark):
    import datetime as dt
    data = [(f"C{i}", dt.date(2024, 1, 1), "cerrado", "media", 1.0, 4.0, 1.0, "a") for i in range(9)]
    data.append(("O1", dt.date(2024, 1, 1), "abierto", "media", 1.0, 4.0, 1.0, "a"))
    rows = _rows(spark, data).withColumn("channel", F.lit("web"))
    cube = kpi_cube(rows, ["category", "channel", "status"])
    h = headline_kpis(cube, Selection()).first()
    assert h["total_requests"] == 10 and h["closure_rate"] == 0.5
    w = weighted_headline(rows, Selection()).first()
    assert w["total_requests"] == 10 and w["closure_rate"] == pytest.approx(0.9)


def test_raw_rating_audit_counts_missing(spark):
    from qualcube.plans.silver import quality_report
    from tests.helpers import bronze
    b = bronze(spark, [{"satisfaction_rating": ""}, {"satisfaction_rating": "9"}, {"satisfaction_rating": "3"}])
    off = offices(spark)
    silver = sr.silver_requests(sr.silver_state(sr.tag_requests(b, off, sr.SilverOptions(id_pattern="^REQ-[0-9]{4}$"))))
    raw_off = spark.createDataFrame(OFFICES, list(sr.OFFICE_COLUMNS))
    rep = {(r["table_name"], r["metric"], r["column_name"]): r["count"] for r in quality_report(b, raw_off, silver, off).collect()}
    assert rep[("solicitudes", "rating_out_of_range_raw", "satisfaction_rating")] == 2
    assert rep[("solicitudes", "rows_raw", None)] == 3
    assert rep[("oficinas", "rows_clean", None)] == 6
