"""Cleaning runs in methods that the JVM compiles, which it does up to 8,000 bytes."""

import re

from qualcube.plans import service_requests as sr
from tests.helpers import bronze, offices


def test_cleaning_requests_makes_no_method_too_long_to_compile(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        sr.silver_state(sr.tag_requests(bronze(spark, [{}]), offices(spark))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
