"""Loading the workload's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.plans import service_requests as sr
from qualcube.plans.stored import stored
from qualcube.sources.tables import load_table, with_file_position


def landed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed request lines: 21 raw text columns plus file, line number and load time."""
    return load_table(spark, base_dir, "service_requests").select(*sr.BRONZE_COLUMNS)


def bronze_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze request rows: landed lines with exact null words mapped to null."""
    return sr.map_null_words(landed_requests(spark, base_dir))


def raw_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw office directory with its file position (``_file``, ``_row``)."""
    return with_file_position(load_table(spark, base_dir, "offices").select(*sr.OFFICE_COLUMNS))


def silver_offices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Silver office dimension, stored until the directory's file changes: every request job joins it."""
    return stored(spark, base_dir, "silver_offices", ("offices",),
                  lambda: sr.clean_offices(raw_offices(spark, base_dir), [F.col("_file"), F.col("_row")]))
