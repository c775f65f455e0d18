"""Token ids of a corpus in compact files: canonical Huffman codes of bounded length.

The code lengths come from how often each id occurs in the whole corpus. A file folder holds
``codes`` (one length per id, which is all a canonical code needs) and ``documents``: one row per
document, in folders ``part=0, 1, ...`` of ascending ``doc_id``, sorted within each. A row is a block
that can be decoded alone: its code bits, and the bit offset of every ``STRIDE``-th id, from which
a reader decodes many stretches at once by table look-up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualcube.llm.tables import written
from qualcube.llm.tokens import shared_tokenizer
from qualcube.llm.words import ranges, text_slices

LONGEST_CODE = 20
STRIDE = 256
BYTES_AT_ONCE = 2 << 20  # of ids or codes, which take some ten times that in memory while they are worked on
BLOCKS = "doc_id bigint, n_tokens bigint, checkpoints array<int>, data binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits per symbol of an optimal prefix code without codes over ``longest`` bits (the
    package-merge method); 0 for symbols that never occur."""
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    weights, n = counts[order], len(order)
    lengths = np.zeros(len(counts), np.int64)
    if n == 1:
        lengths[order] = 1
    if n < 2:
        return lengths
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit codes of {longest} bits")
    merged, own = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        own.append(by_weight < n)
    taken = 2 * n - 2
    for is_symbol in reversed(own):
        symbols = int(is_symbol[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: counted up by length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        longest = int(lengths.max())
        room = 1 << (longest - lengths[order])  # codes as wide as the longest: each takes so many
        codes[order] = (np.cumsum(room) - room) >> (longest - lengths[order])
    return codes


def encode_blocks(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code bits of all documents, where each one's bytes start, and the bit offset of each id
    within its document."""
    bits = lengths[ids]
    ends = np.concatenate([[0], np.cumsum(bits)])
    size = -(-(ends[starts[1:]] - ends[starts[:-1]]) // 8)
    byte_starts = np.concatenate([[0], np.cumsum(size)])
    within = ends[:-1] - np.repeat(ends[starts[:-1]], np.diff(starts))
    at = within + np.repeat(byte_starts[:-1] * 8, np.diff(starts))
    # A code touches at most two 32-bit words; bits never overlap, so sums put them together.
    placed = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    word, n = at >> 5, int(byte_starts[-1] // 4 + 2)
    words = np.bincount(word, placed >> np.uint64(32), n) + np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), n)
    return words.astype(">u4").tobytes(), byte_starts, within


def decode_blocks(data: bytes, bit_starts: np.ndarray, counts: np.ndarray, table: np.ndarray, longest: int) -> np.ndarray:
    """The ids of many stretches: ``counts`` ids from each of ``bit_starts``, one after another. All
    stretches advance together, one id at a time. ``table`` gives 32 * id + length by the next
    ``longest`` bits."""
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    window = raw[:-3] << np.uint64(24) | raw[1:-2] << np.uint64(16) | raw[2:-1] << np.uint64(8) | raw[3:]
    order = np.argsort(-counts, kind="stable")
    at, left = bit_starts[order], counts[order]
    to = (np.cumsum(counts) - counts)[order]
    out = np.empty(int(counts.sum()), np.uint32)
    for k in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left, -k, side="left"))  # those with more than k ids
        at, to = at[:active], to[:active]
        found = table[(window[at >> 3] << (at & 7).astype(np.uint64) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - longest)]
        out[to + k] = found >> 5
        at = at + (found & 31)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, part_tokens: int = 8_000_000) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``; null texts count as empty), each closed by
    ``end_id``, to the new folder ``path``. A part holds about ``part_tokens`` ids.

    Documents with the same ``doc_id`` each keep a row; a null ``doc_id`` comes first."""
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for batch in text_slices(batches):
            ids, starts = tokenizer.encode(batch.column("text"), end_id)
            ids = ids.astype("<u4" if len(tokenizer.last) > 1 << 16 else "<u2")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(starts), pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
            ], names=["doc_id", "n_tokens", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_tokenizer.cache_clear()  # its words aren't needed any more
        total = np.zeros(0, np.int64)
        for batch in text_slices(batches, "ids", BYTES_AT_ONCE):
            ids = _joined_ids(batch)
            more = np.bincount(ids, minlength=len(total))
            more[:len(total)] += total
            total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    ids = written(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenize, "doc_id bigint, n_tokens bigint, ids binary"), "token_ids")
    # At most one row per entry of the vocabulary reaches the driver.
    counts = ids.select("n_tokens", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"]] = counts["n"]
    lengths = code_lengths(by_id)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids", BYTES_AT_ONCE):
            n = batch.column("n_tokens").to_numpy()
            starts = np.concatenate([[0], np.cumsum(n)])
            data, at, within = encode_blocks(_joined_ids(batch), starts, lengths, codes)
            marks = -(-n // STRIDE)
            checkpoints = within[ranges(np.zeros_like(marks), marks) * STRIDE + np.repeat(starts[:-1], marks)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_tokens"),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(marks)]), pa.int32()), pa.array(checkpoints, pa.int32())),
                pa.array([data[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()), batch.column("part"),
            ], names=["doc_id", "n_tokens", "checkpoints", "data", "part"])

    parts = math.ceil(by_id.sum() / part_tokens) or 1
    bounds = ids.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 20 * parts)).first()[0] or []
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.coalesce("doc_id", F.lit(-(1 << 63))))) if parts > 1 else F.lit(0)
    (ids.withColumn("part", part).mapInArrow(encode, f"{BLOCKS}, part int")
     .repartition(parts, "part").sortWithinPartitions("part", "doc_id").write.partitionBy("part").parquet(f"{path}/documents"))


def _joined_ids(batch: pa.RecordBatch) -> np.ndarray:
    column, n = batch.column("ids"), sum(batch.column("n_tokens").to_pylist())
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """The documents of ``path`` as ``doc_id``, ``part``, ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers), or with ``checksums`` the decoded ids' ``ids_crc32`` instead."""
    lengths = spark.read.parquet(f"{path}/codes").toPandas()
    by_id = np.zeros(int(lengths["id"].max()) + 1 if len(lengths) else 1, np.int64)
    by_id[lengths["id"]] = lengths["bits"]
    longest = int(by_id.max())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((np.arange(len(by_id)), by_id))
        order = order[by_id[order] > 0]
        table = np.repeat((order << 5) + by_id[order], 1 << (longest - by_id[order]))
        table = np.append(table, np.zeros((1 << longest) - len(table), table.dtype))
        for batch in text_slices(batches, "data", BYTES_AT_ONCE):
            data, n = batch.column("data").to_pylist(), batch.column("n_tokens").to_numpy()
            at = np.cumsum([0, *map(len, data)])[:-1] * 8
            marks = -(-n // STRIDE)
            bit_starts = batch.column("checkpoints").flatten().to_numpy() + np.repeat(at, marks)
            counts = np.minimum(STRIDE, np.repeat(n, marks) - ranges(np.zeros_like(marks), marks) * STRIDE)
            ids = decode_blocks(b"".join(data), bit_starts, counts, table, longest).astype("<u4")
            ends = np.cumsum(n)
            each = (ids[a:b] for a, b in zip(ends - n, ends))
            last = pa.array(map(zlib.crc32, each), pa.int64()) if checksums else pa.array((x.tobytes() for x in each), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("n_tokens"), last],
                                             names=["doc_id", "part", "n_tokens", "ids_crc32" if checksums else "ids"])

    files = spark.read.schema(f"{BLOCKS}, part int").parquet(f"{path}/documents")
    return files.mapInArrow(decode, "doc_id bigint, part int, n_tokens bigint, " + ("ids_crc32 bigint" if checksums else "ids binary"))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` back, as ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32``. Only
    the totals of the parts are added up in one place."""
    sums = written(read_token_files(spark, path, checksums=True), "token_sums")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.groupBy("part").agg(F.sum("n_tokens").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return sums.join(parts, "part").select(
        "doc_id", (F.col("first") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
