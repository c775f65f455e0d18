"""Stretches of text in which a passage repeats back to back, found by seeds and diagonals.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are identical)
that holds at least ``REPEATS`` periods and ``LEAST_WORDS`` words, and that no neighbouring word extends.
Words ``q`` apart then agree along a diagonal of lag ``q`` at ``max(LEAST_WORDS - q, (REPEATS - 1) * q)``
places or more. So runs with periods up to ``SEED`` share a seed of ``SEED`` words with themselves at that
lag, runs with periods up to twice that one of twice the length, and so on. Within each scale a seed is as long
as the period at least, so its next occurrence in the same text is exactly one period away: no other
pairs of occurrences need be looked at, however often a seed occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.near_duplicates import mix
from qualcube.llm.words import split_words, text_slices

LEAST_WORDS = 24
REPEATS = 3
SEED = 16  # the least number of places that a run of period up to 16 agrees with itself at

SPREAD = np.uint64(0x9E3779B97F4A7C15)

FOUND = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def word_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, by start, then period.

    ``codes`` numbers the words of several texts, one text after another; ``starts`` says where each begins."""
    place = np.arange(len(codes))
    text, ends = (np.repeat(x, np.diff(starts)) for x in (np.arange(len(starts) - 1), starts[1:]))
    seeds = mix(codes.astype(np.uint64) * SPREAD + text.astype(np.uint64))
    found, size = [], 1
    while len(place):
        # Two neighbouring seeds make one of twice the length.
        place = place[place + 2 * size <= ends[place]]
        doubled = np.zeros_like(seeds)
        doubled[place] = mix(seeds[place] * SPREAD + seeds[place + size])
        seeds, size = doubled, 2 * size
        if size < SEED:
            continue
        order = np.argsort(seeds[place], kind="stable")
        at = place[order]
        again = seeds[at[1:]] == seeds[at[:-1]]
        lag, seen = (at[1:] - at[:-1])[again], at[:-1][again]
        fits = (lag <= size) & (lag > (size // 2 if size > SEED else 0))
        found.append(_extended(lag[fits], seen[fits], size))
        # Only seeds that occur more than once can be part of longer ones that do.
        several = np.zeros(len(codes) + 1, bool)
        several[at[1:][again]] = several[seen] = True
        place = place[several[place] & several[np.minimum(place + size, len(codes))]]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(lag: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Runs from seeds of ``size`` words that occur again ``lag`` words later.

    On each lag's diagonal an extension reaches as far as seed follows seed; a seed within what the last
    extension of its lag has covered starts none of its own."""
    order = np.lexsort((place, lag))
    lag, place = lag[order], place[order]
    fresh = np.ones(len(lag), bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(fresh)
    start, period = place[first], lag[first]
    length = place[np.append(first[1:], len(lag)) - 1] - start + size + period if len(lag) else start
    runs = np.stack([start, length, period], axis=1)
    return runs[length >= np.maximum(LEAST_WORDS, REPEATS * period)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words, by start, then period) and ``collapsed`` (the words
    left when every run keeps only its first period, joined by spaces) for every row of ``docs`` (``doc_id``, ``text``).

    A null text has no words: no runs, and an empty ``collapsed``. Repeated rows each get their own."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vocabulary, codes, starts = split_words(batch.column("text"))
            found = word_runs(codes, starts)
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[starts]
            words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), vocabulary.take(pa.array(codes[kept])))
            own = np.searchsorted(found[:, 0], starts)
            found[:, 0] -= np.repeat(starts[:-1], np.diff(own))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in found.T], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs), pc.binary_join(words, " ")],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(find, FOUND)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the one with most periods (of equal ones the first, then the one with
    the smaller period; nulls without runs), and checksums of all runs and of the collapsed text."""
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", F.aggregate("runs", none, more)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
