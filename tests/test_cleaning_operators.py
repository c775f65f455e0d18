"""Generic cleaning operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from qualcube.operators.cleaning import (
    bucket_unlisted, clean_phones, fill_unknown, normalize_headers, null_outside_box, recode,
)


def test_normalize_headers_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Request ID ` int, `Office Id` int")
    assert normalize_headers(df).columns == ["request_id", "office_id"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_headers(clash)


def test_bucket_unlisted_and_fill_unknown(spark):
    df = spark.createDataFrame([("cerrado",), ("perdido",), (None,), ("  NaN ",), ("",)], "status string")
    got = [r[0] for r in bucket_unlisted(df, "status", ["cerrado", "abierto"], "otros").collect()]
    assert got == ["cerrado", "otros", None, "otros", "otros"]
    filled = [r[0] for r in fill_unknown(df, ["status"], "desconocido").collect()]
    assert filled == ["cerrado", "perdido", "desconocido", "desconocido", "desconocido"]
    assert [r[0] for r in recode(df, "status", {"perdido": "otros"}).collect()][:2] == ["cerrado", "otros"]


def test_phones_with_country_code_and_box(spark):
    # made-up phone numbers and coordinates
    df = spark.createDataFrame([("+51 912-345-678", "-12.0", "-77.0"), ("912 345 678", "40.0", "-77.0"),
                                ("12345", "-12.0", "-90.0")], "p string, lat string, lon string")
    plain = [r[0] for r in clean_phones(df, "p", 9, 9).collect()]
    stripped = [r[0] for r in clean_phones(df, "p", 9, 9, strip_prefix="51").collect()]
    assert plain == [None, "912345678", None] and stripped == ["912345678", "912345678", None]
    typed = df.select(F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    boxed = [tuple(r) for r in null_outside_box(typed, "lat", "lon", (-19.5, -0.5, -82.5, -68.0)).collect()]
    assert boxed == [(-12.0, -77.0), (None, -77.0), (-12.0, None)]
