"""Exact search for the largest inner products.

Vectors become whole numbers first, so scores are exact. They are rotated so that the first
coordinates carry most of their length (singular vectors of the whole table), and visited by descending
length. A partial sum over the first coordinates and the Cauchy-Schwarz bound of the rest rule most
candidates out; once even the longest one left cannot reach a query's worst hit, the search ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written

QUERY_ROWS = 1_000  # queries, and candidates, that one task compares
CANDIDATE_ROWS = 20_000
BLOCK = 2_000
HITS = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: floor(``scale`` * x) of each component. Vectors that are null or hold a null or
    non-finite component are left out."""
    v = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("bigint"))
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(fine).select(F.col("vec_id").cast("bigint"), v.alias("v"))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of the whole table, from its ``width`` x ``width`` matrix of products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("v").to_pylist(), width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "row"])

    sums = vectors.select("v").mapInArrow(products, "i bigint, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    cells = sums.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((width, width))
    total[cells["i"], cells["j"]] = cells["x"]
    return np.linalg.eigh(total)[1][:, ::-1]


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best hits of each query among ``vectors``: (query id, vector id, score), ties to smaller ids."""
    q, x = queries @ turn, vectors @ turn
    head = max(1, turn.shape[1] // 4)
    length, q_length = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
    rest, q_rest = np.linalg.norm(x[:, head:], axis=1), np.linalg.norm(q[:, head:], axis=1)
    order = np.lexsort((ids, -length))
    slack = 1e-9 * (q_length.max(initial=0) * length.max(initial=0) + 1)
    exact = q_length.max(initial=0) * length.max(initial=0) < 1 << 52  # whole numbers that doubles hold exactly
    a = queries.astype(float) if exact else queries
    scores, found = np.full((len(q), k), -np.inf if exact else np.iinfo(np.int64).min), np.full((len(q), k), np.iinfo(np.int64).max)
    full = np.zeros(len(q), bool)
    for at in range(0, len(order), BLOCK):
        block = order[at:at + BLOCK]
        worst = np.where(full, scores[:, -1].astype(float), -np.inf) - slack
        if np.all(q_length * length[block[0]] < worst):
            break
        possible = q[:, :head] @ x[block, :head].T + np.outer(q_rest, rest[block]) >= worst[:, None]
        block = np.sort(block[possible.any(axis=0)])
        if not len(block):
            continue
        block = block[np.argsort(ids[block], kind="stable")]
        new = a @ (vectors[block].astype(float) if exact else vectors[block]).T
        own = query_ids[:, None] == ids[block][None, :]
        new[own] = -np.inf if exact else np.iinfo(np.int64).min
        top = np.argsort(-new, axis=1, kind="stable")[:, :k]  # ties stay in the order of ids
        both = np.concatenate([scores, np.take_along_axis(new, top, 1)], axis=1)
        names = np.concatenate([found, np.where(np.take_along_axis(own, top, 1), np.iinfo(np.int64).max, ids[block][top])], axis=1)
        keep = np.lexsort((names, -both), axis=1)[:, :k]
        scores, found = np.take_along_axis(both, keep, 1), np.take_along_axis(names, keep, 1)
        full = found[:, -1] != np.iinfo(np.int64).max
    hit = found != np.iinfo(np.int64).max
    rows = np.nonzero(hit)[0]
    return list(zip(query_ids[rows].tolist(), found[hit].tolist(), scores[hit].astype(np.int64).tolist()))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that meets ``is_query``, the ``k`` other rows with the
    largest inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Fewer, if there are fewer.

    Vectors of different lengths are compared as if the shorter ended in zeros. Blocks of queries meet
    blocks of candidates by an equi-join of their numbers."""
    whole = written(whole_vectors(vectors, scale), "whole_vectors")
    rows, width, queries = whole.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.count_if(F.expr(is_query))).first()
    turn = rotation(whole, width) if width else np.zeros((0, 0))
    q_blocks, c_blocks = math.ceil(queries / QUERY_ROWS) or 1, math.ceil(rows / CANDIDATE_ROWS) or 1
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    dealt = lambda df, own, n, other, m, seed: df.withColumn(own, number(n, seed)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    asked = dealt(whole.where(is_query), "q", q_blocks, "c", c_blocks, 1)
    offered = dealt(whole, "c", c_blocks, "q", q_blocks, 2)

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        hits = best_of(matrix(asked["v"], width), asked["vec_id"].to_numpy(np.int64), matrix(offered["v"], width), offered["vec_id"].to_numpy(np.int64), turn, k) if len(asked) and len(offered) else []
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype="int64")

    hits = asked.groupBy("q", "c").cogroup(offered.groupBy("q", "c")).applyInPandas(compare, HITS)
    ranked = hits.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("p", "b")).select(
        "query_id", (F.col("p") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))
