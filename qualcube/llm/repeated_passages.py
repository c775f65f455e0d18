"""Removal of passages that repeat across documents, by sliding spans of sentences.

The shortest runs of several sentences with enough words are hashed, from every sentence on and up to
every sentence, and so is each long sentence alone. The hashes are joined over the whole corpus;
sentences covered by a run that occurred before, in the order of ``doc_id`` and place, are removed. A
sentence that repeats only in part stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written
from qualcube.llm.words import text_slices

SENTENCE = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\s]+")
CUTS = "array<struct<first:int,last:int>>"


def sentence_runs(text: str, least_sentences: int, least_words: int, least_alone: int) -> Iterator[tuple[int, int, int]]:
    """First and last sentence and hash of each run. Case and white space don't count."""
    words = [s.lower().split() for s in SENTENCE.findall(text)]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(w)) for w in words], np.uint64).tobytes()
    run = lambda first, last: (first, last, xxhash.xxh3_64_intdigest(hashes[8 * first:8 * last + 8]) - (1 << 63))
    yield from (run(k, k) for k, own in enumerate(words) if len(own) >= least_alone)
    last, total = -1, 0
    short = lambda: total < least_words or last + 1 - first < least_sentences
    for first, own in enumerate(words):
        while last + 1 < len(words) and short():
            last += 1
            total += len(words[last])
            if first and short():  # a passage may end here, and what is left of it is too short for a run
                yield run(first - 1, last)
        if short():
            return
        yield run(first, last)
        total -= len(own)


def without_repeats(docs: DataFrame, least_sentences: int = 2, least_words: int = 8, least_alone: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed``, how many sentences that were. A
    column of that name is replaced.

    A passage is a run of at least ``least_sentences`` whole sentences with ``least_words`` words together, or one
    sentence of at least ``least_alone`` words. The first occurrence stays. Null texts stay null; a text that only
    repeats others becomes empty. Rows without ``doc_id`` stay as they are, and rows with the same ``doc_id`` are
    cut alike."""
    docs = docs.drop("n_removed")
    names = docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [(doc, *run) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for run in sentence_runs(text, least_sentences, least_words, least_alone)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                                             names=["doc_id", "first", "last", "run"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, removed = batch.column("text").to_pylist(), [0] * batch.num_rows
            for i, cuts in enumerate(batch.column("cuts").to_pylist()):
                if cuts:
                    sentences = SENTENCE.findall(texts[i])
                    gone = {k for c in cuts for k in range(c["first"], c["last"] + 1)}
                    texts[i], removed[i] = "".join(s for k, s in enumerate(sentences) if k not in gone), len(gone)
            kept = {n: batch.column(n) for n in names} | {"text": pa.array(texts, batch.column("text").type), "n_removed": pa.array(removed, pa.int32())}
            yield pa.RecordBatch.from_pydict(kept)

    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    runs = written(known.mapInArrow(find, "doc_id bigint, first int, last int, run bigint"), "sentence_runs")
    place = F.struct("doc_id", "first")
    again = runs.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest").select("run", "origin")
    cuts = runs.join(again, "run").where(place != F.col("origin")).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("_doc_id"), F.col("cuts").cast(CUTS).alias("cuts"))
    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    joined = docs.select(F.struct(*docs.columns).alias("d")).join(cuts, F.col("d.doc_id") == F.col("_doc_id"), "left").select("d.*", "cuts")
    return joined.mapInArrow(cut, f"{schema}, n_removed int")
