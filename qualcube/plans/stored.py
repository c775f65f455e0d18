"""Stored layers: Silver and Gold written once per session for a given set of input files,
then read by the downstream jobs, as a pipeline keeps its layer tables.

Jobs that only consume a layer (reports, reviews, dashboard queries) read the written table
instead of recomputing Bronze -> Silver -> Gold inside their own plan. The key is the
inputs' files with their sizes and times, so changed inputs are rebuilt. The build jobs themselves always build.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.sources.layers import has_committed, read_layer, write_layer
from qualcube.sources.tables import table_path
from qualcube.sources.workspace import new_run_dir

_written: dict[tuple, str] = {}


def input_version(spark: SparkSession, base_dir: str, table: str) -> tuple:
    """How many files a table has and a checksum of their names, sizes and modification times, so that
    a file replaced in place counts as a change. The files are listed, not read."""
    files = spark.read.format("binaryFile").load(table_path(base_dir, table))
    return (base_dir, table, *files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def stored(spark: SparkSession, base_dir: str, name: str, tables: tuple[str, ...],
           build: Callable[[], DataFrame]) -> DataFrame:
    """The layer ``name`` built from ``tables`` in ``base_dir``: written on first use in this
    session, read back afterwards."""
    key = (spark.sparkContext.applicationId, name, *(input_version(spark, base_dir, t) for t in tables))
    path = _written.get(key)
    if path is None or not has_committed(spark, path):
        path = write_layer(build(), new_run_dir(spark, name))
        _written[key] = path
    return read_layer(spark, path)
