"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with the same set of word shingles are one node. Every node's signature is read in several
orders; in each, nodes that agree on the first ``DEPTH`` values form a region, sorted by the values
that follow. Neighbours in that order share the longest prefixes, so the depth adapts to the region:
among them each node finds its likeliest partner. These links are confirmed first, which connects most of
a large group without its quadratic number of links. Then all pairs within a region that are not
connected yet are compared, in blocks where a region is large, and only links that connect something new
leave their block. Signatures drop hopeless pairs; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.graph import connected_components
from qualcube.llm.tables import written
from qualcube.llm.words import split_words, text_slices

HASHES = 512
DEPTH = 5
NEIGHBOURS = 512  # how far a node looks for its likeliest partner
BLOCK_NODES = 1024  # larger regions are compared block by block
MISSED = 1e-5  # chance that a pair at the threshold shares no region

SIGNED = "doc_id bigint, n_shingles bigint, node bigint, signature binary, regions array<struct<region: bigint, deeper: bigint>>"


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``size`` words (A-Z in lower case), one text
    after another, and where each text's start. A text with fewer words is one run of all its words."""
    vocabulary, codes, starts = split_words(pc.ascii_lower(texts))
    words = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)[codes]
    n_words = np.diff(starts)
    runs = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    run_starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(starts[:-1] - run_starts[:-1], runs) + np.arange(run_starts[-1])
    length = np.repeat(np.minimum(n_words, size), runs)
    hashes = length.astype(np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        hashes = np.where(k < length, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + padded[first + k]), hashes)
    new = np.ones(len(hashes), bool)
    for a, b in zip(run_starts[:-1], run_starts[1:]):
        hashes[a:b].sort()
    new[1:] = hashes[1:] != hashes[:-1]
    new[run_starts[:-1][runs > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[run_starts]


def minhash(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``HASHES`` values of 8 bits for each non-empty set."""
    multipliers = np.random.default_rng(1).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    values = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts) - 1, HASHES), np.uint8)
    for k, m in enumerate(multipliers):
        least = np.minimum.reduceat(values * m, starts[:-1])
        out[:, k] = (least ^ least >> np.uint32(8) ^ least >> np.uint32(16)).astype(np.uint8)
    return out


def orders_for(threshold: float) -> int:
    """How many orders leave a pair at the threshold without a common region in ``MISSED`` of cases."""
    return math.ceil(math.log(MISSED) / math.log1p(-threshold ** DEPTH))


def region_orders(threshold: float) -> np.ndarray:
    """One row per order: the positions of the values that make a region, then those that sort it."""
    rng = np.random.default_rng(2)
    return np.stack([rng.permutation(HASHES)[:DEPTH + 8] for _ in range(orders_for(threshold))])


def signed_documents(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Each document's number of shingles, the hash of its shingle set, its signature and regions.

    The last ten bits of a region number its order."""
    orders = region_orders(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, starts = shingle_sets(batch.column("text"), size)
            n = np.diff(starts)
            some = np.flatnonzero(n)
            signature = minhash(sets, np.append(starts[:-1][some], len(sets))) if len(some) else np.empty((0, HASHES), np.uint8)
            region = np.empty((len(some), len(orders)), np.uint64)
            deeper = np.zeros_like(region)
            for t, order in enumerate(orders):
                for k in order[:DEPTH]:
                    deeper[:, t] = deeper[:, t] << np.uint64(8) | signature[:, k]
                region[:, t] = mix(deeper[:, t]) << np.uint64(10) | np.uint64(t)
                deeper[:, t] = 0
                for k in order[DEPTH:]:
                    deeper[:, t] = deeper[:, t] << np.uint64(8) | signature[:, k]
            node = np.zeros(len(n), np.uint64)
            node[some] = mix(np.add.reduceat(mix(sets), starts[:-1][some]) + n[some].astype(np.uint64)) if len(some) else 0
            filled = n > 0
            regions = pa.StructArray.from_arrays([pa.array(x.ravel().view(np.int64)) for x in (region, deeper)], names=["region", "deeper"])
            bytes_of = iter(signature)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(node.view(np.int64), mask=~filled),
                pa.array([next(bytes_of).tobytes() if x else None for x in filled], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(filled)]) * len(orders), pa.int32()), regions),
            ], names=["doc_id", "n_shingles", "node", "signature", "regions"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, SIGNED)


def least_share(threshold: float) -> float:
    """The share of equal signature values below which a pair is taken for no link: of the pairs
    at a threshold of 0.8 or 0.85, about 1 in a million lies below."""
    return (threshold - 5 * math.sqrt(threshold * (1 - threshold) / HASHES)) * (1 - 1 / 256) + 1 / 256


def signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _likeliest(members: DataFrame, threshold: float) -> DataFrame:
    """For nodes ``b`` with another ``label`` near before them in a region's order, the most similar such
    node ``a`` over all regions, if signatures leave a chance of a link."""
    least = least_share(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = np.empty(0, np.int64)
        node, label, signature = region, region, np.empty((0, HASHES), np.uint8)
        for batch in batches:
            old = len(region)
            region, node, label = (np.concatenate([x, batch.column(c).to_numpy()]) for x, c in ((region, "region"), (node, "node"), (label, "label")))
            signature = np.concatenate([signature, signature_rows(batch.column("signature"))])
            begins = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1]]))
            first = np.maximum(np.repeat(begins, np.diff(begins, append=len(region))), np.arange(len(region)) - NEIGHBOURS)
            found = []
            for i in (np.flatnonzero(first[old:] < np.arange(old, len(region))) + old).tolist():
                near = np.arange(first[i], i)
                near = near[label[near] != label[i]]
                if len(near):
                    share = np.count_nonzero(signature[near] == signature[i], axis=1) / HASHES
                    if share.max() >= least:
                        found.append((node[near[np.argmax(share)]], node[i], share.max()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b", "share"])
            last = max(begins[-1], len(region) - NEIGHBOURS) if len(region) else 0
            region, node, label, signature = region[last:], node[last:], label[last:], signature[last:]

    # By range, so that a region held by many nodes is dealt over several tasks.
    dealt = members.repartitionByRange("region", "deeper", "node").sortWithinPartitions("region", "deeper", "node")
    return dealt.mapInArrow(compare, "a bigint, b bigint, share double").groupBy("b").agg(F.max_by("a", F.struct("share", "a")).alias("a"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """The ``members`` of regions with several labels, dealt so that any two of a region meet in one block (``region``,
    ``low``, ``high``), however large the region is."""
    mixed = members.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"), F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    dealt = members.join(mixed.select("region", "blocks"), "region").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return dealt.select("region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "label", "signature")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of one block at a time, from rows sorted by block."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("region", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if start < stop and last is not None and (keys[start] != last).any():
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting = []
            if start < stop:
                waiting.append(batch.slice(start, stop - start))
                last = keys[start]
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _likely(block: pa.RecordBatch, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For rows of a block, later rows with another label whose signatures leave a chance of a link."""
    least, orders = least_share(threshold), region_orders(threshold)[:, :DEPTH]
    region, low, high = (block.column(c)[0].as_py() for c in ("region", "low", "high"))
    own, label = (block.column(c).to_numpy() for c in ("own", "label"))
    signature = signature_rows(block.column("signature"))
    for i in range(len(own)):
        near = np.arange(i + 1, len(own))
        near = near[(label[near] != label[i]) & ((own[near] != own[i]) | (low == high))]
        if len(near):
            same = signature[near] == signature[i]
            likely = np.count_nonzero(same, axis=1) >= least * HASHES
            near, same = near[likely], same[likely]
            # A pair that shares several regions counts in the first of them.
            near = near[same[:, orders].all(axis=2).argmax(axis=1) == region & 1023]
            if len(near):
                yield i, near


def _unconnected(members: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, threshold: float) -> DataFrame:
    """Pairs of labels whose nodes share a region and are linked, as many as connect what is linked within each block.

    All pairs of a block are looked at where its rows are, so that rows grow with the nodes and not with their pairs."""

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            chosen = np.zeros(block.num_rows, bool)
            for i, near in _likely(block, threshold):
                chosen[i] = chosen[near] = True
            if chosen.any():
                yield block.filter(pa.array(chosen))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            label = block.column("label").to_numpy()
            group, sets, found = label.copy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")], []
            for i, near in _likely(block, threshold):
                for j in near.tolist():
                    if group[i] != group[j] and similar(sets[i], sets[j], threshold):
                        group[group == group[j]] = group[i]
                        found.append((label[i], label[j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b"])

    def sorted_blocks(rows: DataFrame) -> DataFrame:
        return rows.repartition("region", "low", "high").sortWithinPartitions("region", "low", "high", "own")

    dealt = _in_blocks(members)
    left = written(sorted_blocks(dealt).mapInArrow(hopeful, dealt.schema), "unconnected")
    known = _known_sets(left.select("node").distinct(), docs, nodes, size)
    return written(sorted_blocks(left.join(known, "node")).mapInArrow(link, "a bigint, b bigint"), "links")


def similar(x: np.ndarray, y: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``threshold`` (whole percents) at least."""
    percent = round(100 * threshold)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _known_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the ``wanted`` nodes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, starts = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([found[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())], names=["node", "shingles"])

    texts = docs.select("doc_id", "text").join(nodes.join(wanted, "node").select("doc_id", "node"), "doc_id")
    return written(texts.select("node", "text").mapInArrow(sets, "node bigint, shingles binary"), "shingle_sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in both), threshold) for both in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = _known_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, nodes, size)
    both = pairs.join(known.toDF("a", "set_a"), "a").join(known.toDF("b", "set_b"), "b")
    return written(both.select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a bigint, b bigint"), "links")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """For each document ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to) and
    ``kept`` (whether it is that document).

    Documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``threshold`` (whole percents). A document without words is linked with nothing. A row without
    ``doc_id`` takes no part and is kept; rows that repeat a ``doc_id`` share the row's fate."""
    signed = written(signed_documents(docs, size, threshold), "signatures")
    # One text stands for all texts with the same shingles.
    nodes = written(signed.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "nodes")
    first = signed.join(nodes, ["node", "doc_id"]).dropDuplicates(["node"])
    regions = first.select("node", F.explode("regions").alias("r")).select("node", "r.*")
    shared = regions.groupBy("region").agg(F.count("*").alias("n")).where("n > 1").select("region")
    members = written(regions.join(shared, "region").join(first.select("node", "signature"), "node"), "regions")

    pairs = written(_likeliest(members.withColumn("label", F.col("node")), threshold).select("a", "b"), "pairs")
    links = _confirmed(pairs, docs, nodes, size, threshold)
    found = written(connected_components(links), "components")
    labelled = members.join(found, "node", "left").withColumn("label", F.coalesce("component", "node"))
    joined = written(connected_components(_unconnected(labelled, docs, nodes, size, threshold)), "components").toDF("label", "joined")

    found = nodes.join(found, "node", "left").withColumn("label", F.coalesce("component", "node")).join(joined, "label", "left")
    found = found.where("component is not null or joined is not null").select("node", "doc_id", F.coalesce("joined", "label").alias("component"))
    found = written(found, "components")
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = nodes.join(found.join(smallest, "component").select("node", "component_id"), "node", "left")
    groups = groups.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
