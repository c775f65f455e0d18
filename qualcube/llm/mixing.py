"""Mixing of sources to target weights by weighted sampling without replacement.

A source's share of the mix may exceed its size: it then enters as that many whole copies first,
and a sample supplies the rest. The sample takes documents by ascending exponential keys, divided by
each document's quality weight (Efraimidis-Spirakis), until the source's budget is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualcube.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """From 0.1 to 1: the share of a text's characters that aren't symbols of markup or tables."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: float) -> DataFrame:
    """``target`` per source: the total of ``source_size`` shared by weight, none above ``most_copies`` times
    its own size; what that leaves over is shared again by weight.

    ``weights`` go to the sources in code-point order, null last, and start over when used up. There is
    one row per source, so a single ordered pass is enough: the sources that reach their bound are those
    with the smallest bound per weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    bound = most_copies * F.col("source_size")
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))) \
        .withColumn("bound", bound).withColumn("level", F.col("bound") / F.col("weight"))
    everything = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    # The level that all sources from this one on would get if those before it are at their bound.
    level = (total - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = ranked.withColumn("free", F.when(level < F.col("level"), level))
    common = F.first("free", ignorenulls=True).over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.withColumn("target", F.least("bound", F.coalesce(F.col("weight") * common, "bound"))) \
        .select("source", "source_size", F.col("target").cast("double").alias("target"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: float = 3, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` and others) with ``size`` (words), ``source_size``, ``target``
    and ``copies``: how often the mix takes the document.

    Whole copies come first; the sample then takes documents up to the rest of the target, missing it
    by half a document at most. Reruns give the same mix. Documents without
    words are never taken. Equal rows are drawn together. A column with one of these names is replaced."""
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = (F.abs(F.xxhash64(F.lit(seed), "doc_id", "source") % (1 << 52)) + 1) / float((1 << 52) + 1)
    key = -F.log(draw) / quality_weight(F.col("text"))
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "mix_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, most_copies)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = written(targets.join(sources.select(F.col("source").alias("s"), "rows"), F.col("source").eqNullSafe(F.col("s")))
                   .select("source", "source_size", "target", epochs.alias("epochs"), F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets")), "mix_plan")

    # Keys fall into buckets of ascending order, a few thousand documents each; sums over the buckets
    # tell which are taken whole, and only the bucket where the budget ends is sorted.
    joined = sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = joined.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.col("buckets")))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), upto.alias("before"), "words")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    found = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")
    whole = F.col("before") + F.col("words") <= rest
    cut = ~whole & (F.col("before") < rest)
    within = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size"))
    edge = found.where(cut).withColumn("picked", F.col("before") + within - F.col("size") / 2 <= rest)
    chosen = found.where(~cut).withColumn("picked", whole).unionByName(edge)
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("picked").cast("int")).otherwise(0).cast("int")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
