"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from qualcube.sources.workspace import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
