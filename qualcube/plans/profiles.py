"""The running profile of landed requests: how full, varied and large each column's values are, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.functions.numeric import to_double
from qualcube.functions.text import is_missing, strip_ws
from qualcube.operators.profiles import column_profiles, profile_history
from qualcube.plans import service_requests as sr
from qualcube.plans.inputs import landed_requests
from qualcube.sources.layers import read_layer
from qualcube.sources.workspace import new_run_dir


def record_profiles(landed: DataFrame, root: str, delivery: str) -> str:
    """Profile the landed lines of one delivery per month of arrival, and keep that under ``root``. A delivery
    that is recorded again replaces its own profile."""
    values = {c: F.when(~is_missing(c), strip_ws(c)) for c in sr.REQUEST_COLUMNS}
    profiles = column_profiles(landed, F.trunc("ingested_at", "month"), values, {c: to_double(strip_ws(c)) for c in sr.NUMERIC_COLUMNS})
    path = f"{root.rstrip('/')}/delivery={delivery}"
    profiles.write.mode("overwrite").parquet(path)
    return path


def history_of(spark: SparkSession, root: str) -> DataFrame:
    """The history over all deliveries recorded under ``root``; no landed line is read."""
    return profile_history(read_layer(spark, root)).withColumnRenamed("period", "arrival_month")


def landed_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of arrival and column of the landed requests: missing rate, distinct values and median, of the month
    and of everything up to it, and where the month's median lies among earlier values, to notice when a
    sender's data changes. Lines count as often as they landed."""
    root = new_run_dir(spark, "landed_profiles")
    record_profiles(landed_requests(spark, base_dir), root, "all")
    return history_of(spark, root)
