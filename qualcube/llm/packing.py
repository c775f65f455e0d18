"""Packing of token sequences into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; every piece is then an item of a bin-packing problem.
Groups of pieces are packed side by side by best-fit decreasing. A lower bound from dual-feasible
functions certifies a group whose number of sequences cannot be beaten. What the other groups left
unfilled, and the emptiest sequences of the certified ones, is exchanged: it is dealt anew over
fewer groups and packed again, for as long as that saves sequences.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written
from qualcube.llm.tokens import shared_tokenizer
from qualcube.llm.words import text_slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
SEQUENCE = "sequence_id bigint, offset bigint, settled boolean"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text is a document of the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for batch in text_slices(batches):
            ids, starts = tokenizer.encode(batch.column("text"), end_id)
            ids = ids.astype("<u4")
            count = -(-np.diff(starts) // capacity)
            row = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = starts[row] + piece * capacity
            end = np.minimum(begin + capacity, starts[row + 1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                pa.array(end - begin, pa.int64()), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begin, end)], pa.int64()),
            ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, PIECES)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and offset there, and how full each bin is. Items go by descending size into
    the fullest bin that still has room; ties keep their order."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some bin has exactly r units left
    bins, offsets, filled = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = b, filled[b]
        filled[b] += size
        by_room[room - size].append(b)
        rooms |= 1 << room - size
    return bins, offsets, np.asarray(filled, np.int64)


def fewest_bins(sizes: np.ndarray, capacity: int, most_steps: int = 30) -> int:
    """A number of bins that no packing can go below: the best of two families of dual-feasible
    functions, which scale sizes so that whatever fits a bin still sums to at most one."""
    count = np.bincount(sizes, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * x)])
    number = np.concatenate([[0], np.cumsum(count)])
    # Sizes over capacity - e count as a whole bin, those under e as nothing.
    e = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - e + 1]
    best = int(np.max(whole + -(-(total[capacity - e + 1] - total[e]) // capacity)))
    # Sizes are rounded down to steps of 1 / k, unless they are multiples of 1 / (k + 1).
    for k in range(1, most_steps + 1):
        steps, rest = np.divmod((k + 1) * x, capacity)
        best = max(best, -(-int(np.sum(count * np.where(rest == 0, k * x, steps * capacity))) // (k * capacity)))
    return best


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, turn: int) -> DataFrame:
    """Pack ``groups`` random groups of pieces. ``settled`` marks the sequences that no exchange
    could improve: the full ones, and in a certified group all but the emptiest."""

    def pack_group(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        bins, offsets, filled = best_fit_decreasing(sizes, capacity)
        settled = filled == capacity
        if len(filled) == fewest_bins(sizes, capacity):
            settled |= np.arange(len(filled)) != np.argmin(filled)
        return rows.drop(columns="_group").assign(
            sequence_id=(turn << 50) + (key[0] << 26) + bins, offset=offsets, settled=settled[bins])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(groups)))
    return written(dealt.groupBy("_group").applyInPandas(pack_group, f"{schema}, {SEQUENCE}"), "packing")


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Give every row of ``pieces`` a place: ``sequence_id`` and ``offset``, so that no sequence
    holds more than ``capacity`` and each is filled from 0 without gaps.

    ``length`` is the row's size, from 1 to ``capacity``; other columns stay as they are, equal rows
    are packed one by one. A group holds about ``group_rows`` rows whatever the input's size. The
    search ends with the first exchange that saves no sequence.
    """
    place = ("sequence_id", "offset")
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    layout = _pack_groups(rest, capacity, math.ceil(rest.count() / group_rows) or 1, 0)
    done = [whole]
    for turn in itertools.count(1):
        still_open = layout.where(~F.col("settled"))
        rows, used = still_open.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if used < 2:
            break
        again = _pack_groups(still_open.drop(*place, "settled"), capacity, math.ceil(rows / group_rows), turn)
        if again.where(F.col("offset") == 0).count() >= used:
            break
        done.append(layout.where("settled").drop("settled"))
        layout = again
    done.append(layout.drop("settled"))
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(written(token_pieces(docs, tokenizer_path, capacity=capacity), "token_pieces"), capacity)
