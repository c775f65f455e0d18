"""The shared folder where jobs write intermediate and output tables.

It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh private folder of its own (as tests do); on a cluster the
setting is required, since a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    d = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="qualcube-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the shared folder for one run of one job; Spark creates it."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
