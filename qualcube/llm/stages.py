"""Stages of the corpus pipeline: each takes ``(spark, docs, base_dir)``, applies one operator's decisions to
``docs`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and returns what is left, in the same columns.

Other columns of ``docs`` are carried along. Empty tables stay empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.llm.jobs import word_tokenizer
from qualcube.llm.mixing import mixed
from qualcube.llm.near_duplicates import near_duplicates
from qualcube.llm.packing import packed_documents
from qualcube.llm.personal_data import redacted
from qualcube.llm.tables import written
from qualcube.llm.toxicity import with_toxicity
from qualcube.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without documents that are more likely toxic than not."""
    scored = with_toxicity(docs, load_table(spark, base_dir, "labels"))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: texts whose sets of five-word shingles overlap by
    at least 80%. Rows without ``doc_id`` stay. Different texts under one ``doc_id`` count as documents of their own;
    of equal rows one stays."""
    content = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(content).alias("_first"), F.max(content).alias("_last")).where("_first < _last")
    several = written(several.select("doc_id", "_first"), "repeated_ids")
    # Further texts of an id get numbers above all usual ids, so that they give way to other documents.
    further = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    numbered = docs.join(several, "doc_id", "left").withColumn("_id", F.when(content > F.col("_first"), further).otherwise(F.col("doc_id")))
    kept = near_duplicates(numbered.select(F.col("_id").alias("doc_id"), "text")).where("kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    named = numbered.join(kept, "_id", "left_semi").dropDuplicates(["_id"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The mix of all sources: each document as often as the mix takes it."""
    taken = mixed(docs).where("copies > 0").groupBy(F.col("doc_id").alias("d"), F.col("source").alias("s")).agg(F.max("copies").alias("copies"))
    same = F.col("row.doc_id").eqNullSafe(F.col("d")) & F.col("row.source").eqNullSafe(F.col("s"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(taken, same)
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of all documents, placed into sequences."""
    return packed_documents(docs, word_tokenizer())
