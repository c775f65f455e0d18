"""Late offices: requests rejected while the directory lacked their office are tested again once it is there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.plans import service_requests as sr
from qualcube.plans.incremental import merge_state
from qualcube.sources.keyed_runs import KeyedRuns
from qualcube.sources.layers import read_layer, write_layer


def replay_rejected(silver: KeyedRuns, batch: int, rejected: DataFrame, offices: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Test the ``rejected`` landed rows under the directory ``offices`` and append the requests that they insert or
    replace to ``silver``, as number ``batch``; what else is stored stays as it is. Returns, written under ``root``, the
    rows still rejected with the rules they fail, and the requests that changed (``change``: inserted or replaced)."""
    spark = rejected.sparkSession

    def put(df: DataFrame, name: str) -> DataFrame:
        return read_layer(spark, write_layer(df, f"{root}/{name}"))

    tagged = put(sr.tag_requests(rejected.select(*sr.BRONZE_COLUMNS), offices, keep_landed=True), "tested")
    admitted = put(sr.silver_state(tagged), "admitted")
    before = put(silver.matching(admitted, batch - 1), "before")
    winners = merge_state(before, admitted)

    old = before.select(F.col("request_id").alias("_id"), F.struct(*sr.REQUEST_COLUMNS).alias("_old"), F.struct(*sr.LINEAGE).alias("_from"))
    compared = winners.join(old, F.col("request_id") == F.col("_id"), "left")
    won = put(compared.where(F.col("_id").isNull() | (F.col("_from") != F.struct(*sr.LINEAGE))), "won")
    silver.append(won, batch)
    changes = won.where(~F.col("_old").eqNullSafe(F.struct(*sr.REQUEST_COLUMNS))).select(
        *sr.REQUEST_COLUMNS, F.when(F.col("_id").isNull(), "inserted").otherwise("replaced").alias("change"))
    return put(tagged.where("_discard").select("_landed.*", "failed_rules"), "rejected"), put(changes, "changes")
