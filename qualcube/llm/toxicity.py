"""Toxicity scores by weak supervision.

Insults are found by words and by how words begin, in any language. Those that mark toxic documents among
the labelled ones form lexicons; each lexicon, and a few patterns, votes on every document. A generative
model of the votes estimates how reliable the voters are and how much they repeat each other, from
their agreement over all documents, and gives each document a probability of being toxic. A linear
classifier learns those probabilities from all marked terms at once, and scores every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualcube.llm.tables import written
from qualcube.llm.words import split_words, text_slices

BEGINNINGS = (3, 4, 5, 6, None)  # letters; None: the whole word
MARKS = "\"'()[]{}<>*#_-.,:;!?%&$|¡¿«»„“”‘’"
LEXICONS = 12  # with the patterns, votes stay below 2 ** 14 combinations
SAMPLE_ROWS = 20_000


def _beginnings(vocabulary: pa.Array, letters: int | None) -> pa.Array:
    """How each word begins, without marks around it, as ``abc*``; null for words that are shorter."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=MARKS)
    if letters is None:
        return words
    start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, letters), pa.scalar("*", words.type), pa.scalar("", words.type))
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), letters), start, None)


def _term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents of ``sample`` (``text``, ``toxic``) each beginning occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            vocabulary, codes, starts = split_words(batch.column("text"))
            toxic = batch.column("toxic").to_numpy() == 1
            doc = np.repeat(np.arange(len(toxic)), np.diff(starts))
            for letters in BEGINNINGS:
                terms = _beginnings(vocabulary, letters).dictionary_encode()
                term = pc.fill_null(terms.indices, -1).to_numpy()[codes]
                n = len(terms.dictionary)
                pairs = np.unique(doc[term >= 0] * n + term[term >= 0]) if n else np.empty(0, np.int64)
                hits = [np.bincount(pairs[toxic[pairs // n] == t] % n, minlength=n) if n else pairs for t in (True, False)]
                yield pa.RecordBatch.from_arrays([terms.dictionary.cast(pa.string()), *map(pa.array, hits)], names=["term", "toxic", "other"])

    return sample.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, other bigint") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _marked_terms(counts: DataFrame, toxic: int, other: int) -> pd.DataFrame:
    """The beginnings that occur in toxic documents more often than chance among so many explains, the
    clearest first. Their number grows only with the sample's vocabulary."""
    base = toxic / (toxic + other)
    share = F.col("toxic") / (F.col("toxic") + F.col("other"))
    gain = F.col("toxic") * F.log(share / base) + F.when(F.col("other") > 0, F.col("other") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    least = math.log(max(counts.count(), 1)) + 1
    rows = counts.where((F.col("toxic") > 0) & (share > base)).withColumn("gain", gain).where(F.col("gain") > least)
    return rows.orderBy(F.desc("gain"), "term").toPandas()


class Voters:
    """Turns texts into a matrix of which marked beginnings they hold, and into votes."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        # Of terms that hold the same words, only the clearest has an opinion.
        own: list[int] = []
        for i, term in enumerate(t.rstrip("*") for t in terms):
            if not any(term.startswith(s) or s.startswith(term) for s in (terms[k].rstrip("*") for k in own)):
                own.append(i)
        self.lexicons = [own[k::LEXICONS] for k in range(min(LEXICONS, len(own)))]

    def found(self, texts: pa.Array) -> np.ndarray:
        vocabulary, codes, starts = split_words(texts)
        out = np.zeros((len(texts), len(self.terms)), bool)
        doc = np.repeat(np.arange(len(texts)), np.diff(starts))
        for letters in BEGINNINGS:
            term = pc.fill_null(pc.index_in(_beginnings(vocabulary, letters), pa.array(self.terms, vocabulary.type)), -1).to_numpy()[codes]
            out[doc[term >= 0], term[term >= 0]] = True
        return out

    def votes(self, texts: pa.Array, found: np.ndarray) -> np.ndarray:
        """One column per lexicon, then: shouting, and several marked words."""
        text = pc.fill_null(texts, "")
        shouts = pc.greater_equal(pc.count_substring(text, "!"), 5).to_numpy(zero_copy_only=False)
        own = [i for lexicon in self.lexicons for i in lexicon]
        return np.column_stack([*(found[:, lexicon].any(axis=1) for lexicon in self.lexicons), shouts, found[:, own].sum(axis=1) >= 2])


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, turns: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds per voter for a vote and for its absence, and a first entry for the prior.

    ``votes`` are the distinct combinations and ``counts`` their documents. Each voter fires with one
    probability in toxic documents and another elsewhere; both are estimated by expectation maximisation
    that starts from "toxic where most marks are". Voters that agree more than the classes explain share
    their weight."""
    v, n = votes.astype(float), counts.astype(float)
    marks = v[:, :-2].sum(axis=1) + v[:, -1]
    p = np.where(marks > 0, 0.9, 0.1 * prior)
    weight = np.ones(v.shape[1])
    for _ in range(turns):
        fires = [np.clip((v.T @ (n * q) + 0.01) / (np.sum(n * q) + 1), 1e-6, 1 - 1e-6) for q in (p, 1 - p)]
        off = sum((v - f).T @ ((v - f) * (n * q)[:, None]) for f, q in zip(fires, (p, 1 - p)))
        scale = np.sqrt(np.maximum(np.diag(off), 1e-9))
        correlation = np.clip(off / np.outer(scale, scale), 0, 1)
        weight = 1 / np.maximum(1, (correlation ** 2).sum(axis=1))
        speaks = fires[0] > fires[1]  # a voter that fires more often elsewhere has no say
        yes, no = (np.where(speaks, np.log(x / y) * weight, 0.0) for x, y in (fires, (1 - fires[0], 1 - fires[1])))
        odds = math.log(prior / (1 - prior)) + v @ yes + (1 - v) @ no
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.append(math.log(prior / (1 - prior)), yes), np.append(0.0, no)


def with_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) and ``toxicity``: a score from 0 to 1 for every row. A column of
    that name is replaced.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null: unknown). The labels of held-out documents are never
    read. At most ``sample_rows`` labelled documents are used to learn; votes are counted over all
    documents. Texts that are null or empty score as texts without marks. Where labels teach nothing,
    every score is the share of toxic ones."""
    docs = docs.drop("toxicity")
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = written(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxic_sample")
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = _marked_terms(written(_term_counts(sample), "toxic_terms"), toxic, rows - toxic) if 0 < toxic < rows else None
    if terms is None or not len(terms):
        return docs.withColumn("toxicity", F.lit(float(toxic / rows) if rows else 0.0))
    voters = Voters(terms["term"].tolist())

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            votes = voters.votes(batch.column("text"), voters.found(batch.column("text")))
            ballot, n = np.unique(votes @ (1 << np.arange(votes.shape[1])), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ballot, pa.int64()), pa.array(n, pa.int64())], names=["ballot", "n"])

    ballots = docs.select("text").mapInArrow(vote, "ballot bigint, n bigint").groupBy("ballot").agg(F.sum("n").alias("n")).orderBy("ballot").toPandas()
    votes = ballots["ballot"].to_numpy()[:, None] >> np.arange(len(voters.lexicons) + 2) & 1
    yes, no = label_model(votes, ballots["n"].to_numpy(), toxic / rows)

    def posterior(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = voters.found(batch.column("text"))
            v = voters.votes(batch.column("text"), found)
            p = 1 / (1 + np.exp(-np.clip(yes[0] + v @ yes[1:] + ~v @ no[1:], -30, 30)))
            held = pa.array([np.flatnonzero(row) for row in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([held, pa.array(p)], names=["found", "p"])

    judged = sample.select("text").mapInArrow(posterior, "found array<int>, p double")
    # Each document counts as toxic with its probability and as not toxic with the rest. Documents with the same terms,
    # most of all those without any, are one row of training data.
    alike = written(judged.groupBy("found").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")), "toxic_judged")
    cases = F.array(F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("weight")))
    features = F.transform(F.sequence(F.lit(0), F.lit(len(terms) - 1)), lambda i: F.array_contains("found", i).cast("double"))
    both = alike.select(array_to_vector(features).alias("features"), F.explode(cases).alias("x")).select("features", "x.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(both)
    slope, base = model.coefficients.toArray(), float(model.intercept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            odds = voters.found(batch.column("text")) @ slope + base
            yield batch.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(score, f"{schema}, toxicity double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 on) for every row of ``docs``."""
    scored = with_toxicity(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
