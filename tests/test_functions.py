import datetime as dt

from pyspark.sql import functions as F

from qualcube.functions import (
    clean_text, digits_only, gap_hours, is_missing, matches_email, parse_iso_timestamp, strip_ws, to_double,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_white_space(spark):
    assert one(spark, "\t  ab c　\n", strip_ws) == "ab c"
    assert one(spark, "\x1cx\x1f", strip_ws) == "x"
    assert one(spark, "x", strip_ws) == "x"
    assert one(spark, "", strip_ws) == ""
    assert one(spark, None, strip_ws) is None


def test_null_words_are_exact_and_case_sensitive(spark):
    for w in ["", "NULL", "null", "NaN", "nan", "None", "none", "  none "]:
        assert one(spark, w, clean_text) is None, w
    for w in ["NONE", "N/A", "Null", "NAN"]:
        assert one(spark, w, clean_text) == w
    assert one(spark, " NONE ", lambda c: is_missing(c)) is False
    assert one(spark, None, lambda c: is_missing(c)) is True


def test_digits_keep_any_script(spark):
    assert one(spark, "+51 912-345-678", digits_only) == "51912345678"
    assert one(spark, "９１２x3", digits_only) == "９１２3"


def test_email_shape(spark):
    assert one(spark, "A@b.pe", matches_email) is True
    assert one(spark, "a@b", matches_email) is False
    assert one(spark, "a b@c.pe", matches_email) is False
    assert one(spark, "a b@c.pe", matches_email) is False


def test_iso_timestamps(spark):
    assert one(spark, "2024-03-10T10:00:00", parse_iso_timestamp) == dt.datetime(2024, 3, 10, 10)
    assert one(spark, "2024-03-10 10:00", parse_iso_timestamp) == dt.datetime(2024, 3, 10, 10)
    assert one(spark, "2024-03-10", parse_iso_timestamp) == dt.datetime(2024, 3, 10)
    assert one(spark, "2024-03-10T10:00:00-05:00", parse_iso_timestamp) == dt.datetime(2024, 3, 10, 10)
    assert one(spark, "2024-03-10T10:00:00.5Z", parse_iso_timestamp) == dt.datetime(2024, 3, 10, 10, 0, 0, 500000)
    for bad in ["2024-02-30", "10/03/2024 10:00", "not a date", "2024-03-10T24:00:00", "2024-3-1"]:
        assert one(spark, bad, parse_iso_timestamp) is None, bad


def test_numbers_never_raise_or_give_nan(spark):
    assert one(spark, "1e3", to_double) == 1000.0
    assert one(spark, "-12.5", to_double) == -12.5
    assert one(spark, ".5", to_double) == 0.5
    for bad in ["NAN", "inf", "0x10", "12,5", "S/ 12", "1d", "abc", "1e400", None]:
        assert one(spark, bad, to_double) is None, bad


def test_gap_hours_is_exact(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 10), dt.datetime(2024, 3, 12, 16, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(gap_hours("a", "b")).first()[0] == 54.5
