"""Shards of near-equal size that keep linked documents together, by balanced label propagation.

Documents with equal ``link`` values are neighbours. All start on shards by hash. In each turn, the documents of
a link value that share a shard ask to move to the shard where most of their neighbours' bytes are,
or, if these fill more than one shard, to one of the fewest that hold them. A shard admits requests up to its quota:
its room, and what asks to leave it. Turns end when they bring no more neighbours together. Documents without
neighbours then even the shards out: large ones each go to the smallest shard, the rest are dealt into the room
left. Running totals are taken over bins of rows, so no task ever sees a whole shard, and a link value
shared by very many documents counts as at most ``PARTS`` rows per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualcube.llm.tables import written

BINS = 256
PARTS = 16  # a link value's documents on one shard move in so many parts
LARGE = 100  # a document is large if that many would fill a shard


def within_quota(cells: DataFrame, quota: DataFrame, priority: Column) -> DataFrame:
    """The ``cells`` (``link``, ``part``, ``shard``, ``size``) that fit into each shard's ``quota``, highest ``priority`` (a small
    whole number) first. Cells of equal priority are admitted in bins; a bin that doesn't fit is left out."""
    keys = ["shard", "priority", "bin", "part"]
    binned = cells.withColumns({"priority": priority, "bin": F.pmod(F.xxhash64("link"), F.lit(BINS))})
    order = Window.partitionBy("shard").orderBy(F.desc("priority"), "bin", "part")
    bins = binned.groupBy(*keys).agg(F.sum("size").alias("asked")).join(quota, "shard")
    fits = bins.withColumn("total", F.sum("asked").over(order)).where("total <= quota").select(*keys)
    return binned.join(fits, keys, "left_semi").drop("priority", "bin")


def propagated(cells: DataFrame, shards: DataFrame, capacity: int) -> DataFrame:
    """``cells`` (documents of one ``link``, ``home`` and ``part``, together of ``size`` bytes) with the ``shard`` that each ends up on."""
    best, together = None, -1.0
    cells = written(cells.withColumn("shard", F.col("home")), "labels")
    while True:
        labels = written(cells.groupBy("link", "shard").agg(F.sum("size").alias("size")), "labels")
        now = labels.agg(F.sum(F.col("size").cast("double") * F.col("size"))).first()[0] or 0.0
        if now <= together:
            return best
        best, together = cells, now
        loads = labels.groupBy("shard").agg(F.sum("size").alias("load"))
        room = shards.join(loads, "shard", "left").select("shard", (capacity - F.coalesce("load", F.lit(0))).alias("room"))
        # One entry per shard at most. Shards that can take all the others' documents come first.
        near = labels.join(room, "shard").groupBy("link").agg(F.sum("size").alias("all"), F.collect_list(F.struct("size", "shard", "room")).alias("near")).where(F.size("near") > 1)
        fits = F.transform("near", lambda x: F.struct((x["room"] >= F.col("all") - x["size"]).alias("fits"), x["size"].alias("size"), x["shard"].alias("shard"), x["room"].alias("room")))
        near = near.select("link", "all", F.sort_array(fits, asc=False).alias("near"))
        count = F.aggregate("near", F.struct(F.col("all").alias("rest"), F.lit(0).alias("n")), lambda state, x: F.struct(
            (state["rest"] - x["size"] - F.greatest(x["room"], F.lit(0))).alias("rest"), (state["n"] + F.when(state["rest"] > 0, 1).otherwise(0)).alias("n")))
        near = near.select("link", "near", F.slice("near", F.lit(1), count["n"]).alias("held"))
        to = F.element_at("held", (F.pmod(F.xxhash64("link", "home", "part"), F.size("held")) + 1).cast("int"))
        asking = cells.join(near, "link").where(~F.array_contains(F.col("held.shard"), F.col("shard")))
        asking = written(asking.select("link", "home", "part", "size", F.col("shard").alias("left"), to["shard"].alias("shard"), to["size"].alias("neighbours")), "requests")
        leaving = asking.groupBy(F.col("left").alias("shard")).agg(F.sum("size").alias("leaving"))
        quota = room.join(leaving, "shard", "left").select("shard", (F.col("room") + F.coalesce("leaving", F.lit(0))).alias("quota"))
        moves = within_quota(asking, quota, F.floor(F.log2("neighbours"))).select("link", "home", "part", F.col("shard").alias("to"))
        cells = written(cells.join(moves, ["link", "home", "part"], "left").select("link", "home", "part", "size", F.coalesce("to", "shard").alias("shard")), "labels")


def _smallest_first(rooms: Column, sizes: Column) -> Column:
    """For each of ``sizes`` in turn, the place of the shard with most room left; then the rooms that remain."""
    start = F.struct(rooms.alias("rooms"), F.array().cast("array<int>").alias("shards"))

    def place(state: Column, size: Column) -> Column:
        at = F.array_position(state["rooms"], F.array_max(state["rooms"])).cast("int") - 1
        return F.struct(F.transform(state["rooms"], lambda r, i: F.when(i == at, r - size).otherwise(r)).alias("rooms"),
                        F.concat(state["shards"], F.array(at)).alias("shards"))

    return F.aggregate(sizes, start, place)


def sharded(docs: DataFrame, n_shards: int = 24, link: Column | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt over ``n_shards``: ``doc_id``, ``size`` (bytes of the text, plus 8), ``text_crc32``, ``shard``
    and ``slot`` (a document's number within its shard, without gaps).

    Documents with equal ``link`` (by default their text; null links with nothing) share a shard as far as sizes
    allow. Shards differ by about a hundredth of their size, or by what a single document is larger. A null text
    has no bytes. Repeated rows are documents of their own."""
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                               F.xxhash64(F.col("text") if link is None else link).alias("link"),
                               (F.col("text") if link is None else link).isNotNull().alias("linked"), F.monotonically_increasing_id().alias("row")), "documents")
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = -(-total // n_shards)
    shards = rows.sparkSession.range(n_shards).select(F.col("id").cast("int").alias("shard"))

    dealt = F.pmod(F.xxhash64("row"), F.lit(n_shards * PARTS)).cast("int")
    rows = rows.withColumns({"home": dealt % n_shards, "part": F.floor(dealt / n_shards)})
    several = rows.where("linked").groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    cells = rows.where("linked").join(several, "link").groupBy("link", "home", "part").agg(F.sum("size").alias("size"))
    placed = propagated(cells, shards, capacity)
    # Where links alone overfill a shard, some give way.
    placed = within_quota(placed, shards.withColumn("quota", F.lit(capacity)), F.lit(0)).select("link", "home", "part", F.col("shard").alias("kept"))
    rows = written(rows.join(placed, ["link", "home", "part"], "left").drop("link", "linked", "home", "part"), "placed")

    loads = rows.where("kept is not null").groupBy(F.col("kept").alias("shard")).agg(F.sum("size").alias("load"))
    room = shards.join(loads, "shard", "left").select("shard", (capacity - F.coalesce("load", F.lit(0))).alias("room"))
    free, is_large = rows.where("kept is null").select("row", "size"), F.col("size") * LARGE > capacity
    # Fewer than LARGE * n_shards documents are large.
    large = free.where(is_large).agg(F.sort_array(F.collect_list(F.struct("size", "row")), asc=False).alias("large"))
    rooms = room.agg(F.sort_array(F.collect_list(F.struct("shard", "room"))).alias("rooms"))
    dealt = written(rooms.join(large).select("large", _smallest_first(F.col("rooms.room"), F.col("large.size")).alias("dealt")), "large")
    large_rows = dealt.select(F.explode(F.arrays_zip(F.col("large.row").alias("row"), F.col("dealt.shards").alias("shard"))).alias("x")).select("x.*")

    # The others fill what room is left: each goes where the middle of its bytes falls among all of them.
    part = F.shiftright("row", 33)  # rows were numbered by the task that wrote them
    small = free.where(~is_large).withColumn("part", part)
    parts = small.groupBy("part").agg(F.sum("size").alias("bytes"))
    parts = parts.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("before"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("row")) - F.col("size") / 2
    open_room = F.transform("dealt.rooms", lambda r: F.greatest(r, F.lit(0)).cast("double"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(n_shards)), lambda k: F.aggregate(F.slice("open", 1, k), F.lit(0.0), lambda a, b: a + b))
    ends = dealt.select(open_room.alias("open")).select(ends.alias("ends"))
    small_bytes = small.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("all_bytes"))
    share = F.col("middle") * F.col("ends")[n_shards - 1] / F.col("all_bytes")
    fall = F.least(F.size(F.filter("ends", lambda e: e <= share)), F.lit(n_shards - 1))
    small_rows = small.join(parts, "part").withColumn("middle", middle).join(ends.join(small_bytes)).select("row", fall.alias("shard"))

    filled = rows.join(large_rows.unionByName(small_rows), "row", "left").withColumn("shard", F.coalesce("kept", "shard"))
    filled = written(filled.select("doc_id", "size", "text_crc32", "shard", "row", part.alias("part")), "sharded")
    counts = filled.groupBy("shard", "part").agg(F.count("*").alias("n"))
    counts = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return filled.join(counts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
