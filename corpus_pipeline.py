"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that the next one works on; the
last returns the packed pieces. Between stages, documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualcube.llm import stages
from qualcube.llm.tables import written

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each),
    ("personal_data", stages.redact),
    ("mixing", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
