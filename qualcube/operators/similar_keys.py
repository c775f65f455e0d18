"""Which known keys an unknown one was most likely meant to be.

Two keys at most two edits apart share a form that deleting up to two characters of each gives, so close
keys meet in a join by form instead of being compared pair by pair. Only keys without such a neighbour are
compared with the whole directory, in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
LONGEST = 24  # longer keys have too many forms and go straight to the blocks
BLOCK = 1000


def _one_less(key: Column) -> Column:
    """``key`` without each of its characters in turn."""
    cut = lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key)))
    return F.when(F.length(key) > 0, F.transform(F.sequence(F.lit(1), F.length(key)), cut)).otherwise(F.array().cast("array<string>"))


def deletion_forms(key: Column) -> Column:
    """``key`` and what is left of it without one or two of its characters."""
    once = _one_less(key)
    return F.array_distinct(F.concat(F.array(key), once, F.flatten(F.transform(once, _one_less))))


def nearest_keys(unknown: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``unknown`` with ``distance``, the fewest single-character edits to any key in ``known``, and ``nearest``, all
    known keys at that distance in text order. Case doesn't count. Without known keys, and for a null key,
    ``distance`` is null and ``nearest`` empty. ``unknown`` has one row per key."""
    asked = unknown.select(F.col(key).alias("_asked"), F.lower(key).alias("_a")).where("_asked is not null")
    named = known.select(F.col(key).alias("_known"), F.lower(key).alias("_k")).where("_known is not null").distinct()

    def by_form(keys: DataFrame, c: str, longest: int) -> DataFrame:
        return keys.where(F.length(c) <= longest).select("*", F.explode(deletion_forms(F.col(c))).alias("_form"))

    met = by_form(asked, "_a", LONGEST).join(by_form(named, "_k", LONGEST + EDITS), "_form").drop("_form").distinct()
    close = met.select("_asked", F.levenshtein("_a", "_k").alias("_d"), "_known").where(F.col("_d") <= EDITS)

    blocks = max(1, -(-named.count() // BLOCK))
    directory = named.groupBy(F.pmod(F.xxhash64("_known"), F.lit(blocks)).alias("_block")).agg(F.collect_list(F.struct("_known", "_k")).alias("_keys"))
    others = asked.join(close.select("_asked").distinct(), "_asked", "left_anti").select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    measured = others.join(directory, "_block").select("_asked", F.transform(
        "_keys", lambda k: F.struct(F.levenshtein(F.col("_a"), k["_k"]).alias("_d"), k["_known"].alias("_known"))).alias("_keys"))
    far = measured.select("_asked", F.inline(F.filter("_keys", lambda k: k["_d"] == F.array_min("_keys")["_d"])))

    best = close.unionByName(far).groupBy("_asked", "_d").agg(F.sort_array(F.collect_list("_known")).alias("_names")) \
        .groupBy("_asked").agg(F.min(F.struct("_d", "_names")).alias("_best"))
    return unknown.join(best, unknown[key] == best["_asked"], "left").select(
        *[unknown[c] for c in unknown.columns], F.col("_best._d").alias("distance"),
        F.coalesce("_best._names", F.array().cast("array<string>")).alias("nearest"))
