"""Request records as open data: no personal data, and no description that only a few citizens share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.plans.silver import stored_silver
from qualcube.sources.layers import read_layer, write_layer
from qualcube.sources.workspace import new_run_dir

SUBJECT = ("month_start", "category", "request_type")
PLACES = ("department", "province", "district")  # from coarse to fine


def released(silver: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Requests whose description (month, category, type and place) at least ``k`` known citizens share.

    Requests below that lose their district and are compared again among themselves, then their province, then
    their department; what still fails is withheld. This is decided on the distinct pairs of description and
    citizen, whose rest shrinks from round to round and is kept under ``folder``."""
    rows = silver.withColumn("month_start", F.trunc("created_at", "month")).select(
        F.struct(*SUBJECT, *PLACES).alias("full"), "citizen_id", "status", "satisfaction_rating")
    pairs, decided = rows.select("full", "citizen_id").distinct(), []
    for kept in range(len(PLACES), -1, -1):
        described = pairs.withColumn("shown", F.struct(*[F.col(f"full.{c}") for c in (*SUBJECT, *PLACES[:kept])]))
        enough = described.groupBy("shown").agg((F.count_distinct("citizen_id") >= k).alias("enough"))
        judged = described.join(enough, "shown").select("full", "citizen_id", "enough")
        judged = read_layer(silver.sparkSession, write_layer(judged, f"{folder}/places={kept}"))
        decided.append(judged.where("enough").select("full", F.lit(kept).alias("kept")).distinct())
        pairs = judged.where("not enough").drop("enough")
    levels = decided[0]
    for more in decided[1:]:
        levels = levels.unionByName(more)
    return rows.join(levels, "full").select(
        *[F.col(f"full.{c}") for c in SUBJECT], *[F.when(F.col("kept") > i, F.col(f"full.{c}")).alias(c) for i, c in enumerate(PLACES)],
        "status", "satisfaction_rating")


def open_data_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records that may be published and return them."""
    folder = new_run_dir(spark, "open_data_release")
    return read_layer(spark, write_layer(released(stored_silver(spark, base_dir), f"{folder}/rounds"), f"{folder}/requests"))
