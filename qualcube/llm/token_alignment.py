"""Which tokens of two tokenizers cover the same piece of text, and how often over the corpus.

Both token lists of a text are cut wherever a token of each ends at the same byte: the ends of either list
are looked up in the other's dictionary of ends. Tokens of one such group are linked. How many documents
hold a pair of ids linked is counted over all documents; to weigh each document's own links by these
counts, documents stay together in blocks, so that a pair travels once per block rather than once per document.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written
from qualcube.llm.words import ranges, text_slices

# How the byte-level vocabulary parts a text before it joins bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_IDS = 1 << 15  # more than there are ids in the second vocabulary
BLOCK_BYTES = 8 << 20

DIGEST = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
BLOCK = f"docs array<struct<{DIGEST.replace(' ', ': ').replace(',:', ',')}>>, n_pairs binary, pairs binary, times binary, known array<int>, held array<int>"


class Vocabularies:
    """The two tokenizers: ``ranks`` names a file of byte-level tokens with their ids, ``pieces`` a sentence-piece model."""

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=tokens, special_tokens={})
        self.first_length = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_length[list(tokens.values())] = [len(token) for token in tokens]
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        n = self.second.get_piece_size()
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(map(self.second.id_to_piece, range(n)))]
        self.second_length = np.array(list(map(len, self.second_bytes)))
        # Decimal ids with each mark that can follow one, for writing groups out.
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.first_length), n))])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids by either tokenizer, after a space; none if the second one changes the text."""
        second = self.second.encode(text) if text else []
        if not second or b"".join(map(self.second_bytes.__getitem__, second)) != b" " + text.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self.first.encode_to_numpy(" " + text).astype(np.int64), np.array(second, np.int64)


@cache
def vocabularies(ranks: str, pieces: str) -> Vocabularies:
    """Both tokenizers, loaded once per Python worker."""
    return Vocabularies(ranks, pieces)


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of either list lie before each place where tokens of both end, given all tokens' lengths."""
    of_first = {end: i for i, end in enumerate(np.cumsum(first).tolist(), 1)}
    of_second = {end: i for i, end in enumerate(np.cumsum(second).tolist(), 1)}
    both = sorted(of_first.keys() & of_second.keys())
    return [of_first[end] for end in both], [of_second[end] for end in both]


def _align(texts: pa.Array, v: Vocabularies) -> dict[str, np.ndarray]:
    """Numbers, groups and links of each text."""
    firsts, seconds, cuts = [], [], []
    for text in texts.to_pylist():
        a, b = v.encode(text)
        firsts.append(a)
        seconds.append(b)
        cuts.append(shared_ends(v.first_length[a], v.second_length[b]))
    n_a, n_b, n_groups = (np.array(list(map(len, x)), np.int64) for x in (firsts, seconds, [c[0] for c in cuts]))
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    text = np.repeat(np.arange(len(texts)), n_groups)
    end_a = np.array([x for c in cuts for x in c[0]], np.int64) + before_a[text]
    end_b = np.array([x for c in cuts for x in c[1]], np.int64) + before_b[text]
    size_a, size_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
    # Each group is written as its first ids, then its second ones.
    place_a, place_b = np.arange(len(a)) + np.repeat(end_b - size_b, size_a), np.arange(len(b)) + np.repeat(end_a, size_b)
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[end_a - 1], marks_b[end_b - 1] = 1, 2
    ids = np.empty(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a + marks_a * (len(v.written) // 3), b + marks_b * (len(v.written) // 3)
    listed = v.written.take(pa.array(ids))
    at = np.frombuffer(listed.buffers()[1], np.int32)[np.cumsum(np.append(0, n_a + n_b))]
    data = memoryview(listed.buffers()[2] or b"")
    # A link for each first id with each second id of its group.
    many = np.repeat(size_b, size_a)
    pair = np.repeat(a, many) * PIECE_IDS + b[ranges(np.repeat(end_b - size_b, size_a), many)]
    held = np.repeat(np.repeat(text, size_a), many)
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(held, minlength=len(texts)), "pair": pair, "text": held,
            "sha": [hashlib.sha256(data[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(at[:-1].tolist(), at[1:].tolist())]}


def _blocks(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """One row per block of documents: their numbers, each one's distinct pairs of linked ids and how often it has
    them, and the block's ``known`` pairs with how many of its documents hold each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabularies(ranks, pieces)
        for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
            parts = [_align(part.column("text"), v) | {"doc_id": part.column("doc_id")} for part in text_slices([batch], max_bytes=1 << 20)]
            distinct = [np.unique(p["text"] << 32 | p["pair"], return_counts=True) for p in parts]
            pairs = np.concatenate([x & 0xFFFFFFFF for x, _ in distinct]).astype(np.int32)
            n_pairs = np.concatenate([np.bincount(x >> 32, minlength=len(p["n_a"])) for p, (x, _) in zip(parts, distinct)])
            known, held = np.unique(pairs, return_counts=True)
            columns = [pa.concat_arrays([p["doc_id"] for p in parts]), *(pa.array(np.concatenate([p[c] for p in parts])) for c in ("n_a", "n_b", "n_groups", "n_links")),
                       pa.array([x for p in parts for x in p["sha"]])]
            docs_column = pa.StructArray.from_arrays(columns, names=[c.split()[0] for c in DIGEST.split(", ")])
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays([
                one(docs_column), *(pa.array([x.astype(np.int32).tobytes()]) for x in (n_pairs, pairs, np.concatenate([n for _, n in distinct]))),
                one(pa.array(known)), one(pa.array(held.astype(np.int32))),
            ], names=["docs", "n_pairs", "pairs", "times", "known", "held"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(align, BLOCK)


def aligned_tokens(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the numbers of tokens by either tokenizer, of groups and of links,
    ``groups_sha256``, ``n_best`` (links to the partner, or one of the partners, that most documents of the corpus give
    the first id) and ``count_sum`` (how many documents hold the pair, summed over links).

    A null or empty text, and one that the second tokenizer changes, has no tokens: zeros and an empty checksum."""
    blocks = written(_blocks(docs, ranks, pieces).withColumn("block", F.monotonically_increasing_id()), "aligned_blocks")
    known = blocks.select("block", F.explode(F.arrays_zip("known", "held")).alias("k")).select(F.col("block").alias("of_block"), "k.*").withColumnRenamed("known", "pair")
    counts = written(known.groupBy("pair").agg(F.sum("held").alias("documents")), "pair_counts")
    first = F.expr(f"pair div {PIECE_IDS}").alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))  # one row per id of the vocabulary
    judged = counts.select("pair", "documents", first).join(most, "first").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    weighed = known.select("of_block", "pair").join(judged, "pair")

    def weigh(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("pair")
        pair, documents, best = (right.column(c).to_numpy() for c in ("pair", "documents", "best"))
        row = left.to_batches()[0]
        n_pairs, pairs, times = (np.frombuffer(row.column(c)[0].as_buffer(), np.int32) for c in ("n_pairs", "pairs", "times"))
        at = np.searchsorted(pair, pairs)
        ends = np.cumsum(np.append(0, n_pairs))
        sums = [np.diff(np.append(0, np.cumsum(x))[ends]) for x in (times * best[at].astype(np.int64), times * documents[at].astype(np.int64))] if len(pairs) else [np.zeros(len(n_pairs), np.int64)] * 2
        docs_column = row.column("docs").flatten()
        fields = dict(zip((f.name for f in docs_column.type), docs_column.flatten()))
        return pa.table(fields | {"n_best": sums[0], "count_sum": sums[1]})

    payload = blocks.select("block", "docs", "n_pairs", "pairs", "times")
    return payload.groupBy("block").cogroup(weighed.groupBy("of_block")).applyInArrow(weigh, f"{DIGEST}, n_best bigint, count_sum bigint")


def default_vocabularies() -> tuple[str, str]:
    """The byte-level and the sentence-piece file in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
