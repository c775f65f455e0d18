"""Writers for layer tables, versioned outputs, metrics and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException


def write_layer(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write an unpartitioned Parquet table (a folder of part files)."""
    df.write.mode(mode).parquet(path)
    return path


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_versioned(df: DataFrame, root: str, run_date: str) -> str:
    """Write ``df`` as the ``run_date=<D>`` version of a table under ``root``.

    Only that version's folder is replaced, so a rerun for D or a restart after a stop leaves
    other run dates untouched and never duplicates rows. Readers see the version once Spark's
    job commit has moved the files in place.
    """
    path = f"{root.rstrip('/')}/run_date={run_date}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_metrics(df: DataFrame, path: str) -> str:
    """Persist a metrics table as JSON lines (one object per row)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """CSV with one header line, in the first part file; fields holding a comma, quote or line break are
    quoted with embedded quotes doubled; nulls are empty fields."""
    text = ", ".join(f"`{c}` string" for c in df.columns)
    header = df.sparkSession.createDataFrame([tuple(df.columns)], text).coalesce(1)
    rows = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (header.union(rows).write.mode("overwrite")
       .option("escape", '"').option("quote", '"').option("nullValue", "").option("emptyValue", '""')
       .csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An exported CSV as a table again, without its header line."""
    text = StructType([StructField(f.name, StringType()) for f in schema])
    rows = spark.read.option("escape", '"').option("multiLine", True).schema(text).csv(path)
    is_header = F.lit(True)
    for f in schema:
        is_header = is_header & F.col(f"`{f.name}`").eqNullSafe(F.lit(f.name))
    return rows.where(~is_header).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def has_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit (``_SUCCESS`` exists)."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False

