"""Loading input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of Parquet files)."""
    return spark.read.parquet(table_path(base_dir, name))


def with_file_position(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Add the source file and the row index inside it, read from the scan's hidden metadata.
    Sorting by (file, row) gives file order, whatever the split of the scan."""
    return df.select("*", F.col("_metadata.file_path").alias(file_col), F.col("_metadata.row_index").alias(row_col))
