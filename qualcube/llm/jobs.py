"""The corpus jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualcube.llm import packing, token_files
from qualcube.llm.inner_products import top_inner_products
from qualcube.llm.mixing import mixed
from qualcube.llm.near_duplicates import near_duplicates
from qualcube.llm.personal_data import KINDS, listed, personal_spans
from qualcube.llm.quality_rules import quality_verdicts
from qualcube.llm.repeated_passages import without_repeats
from qualcube.llm.sharding import sharded
from qualcube.llm.token_alignment import aligned_tokens, default_vocabularies
from qualcube.llm.toxicity import toxicity_scores
from qualcube.sources.tables import load_table
from qualcube.sources.workspace import new_run_dir


def word_tokenizer() -> str:
    """The word-level tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces, placed into sequences of 2048 tokens."""
    return packing.packed_documents(load_table(spark, base_dir, "documents"), word_tokenizer())


def token_file_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as coded token files, read them back and locate every document there."""
    path = f"{new_run_dir(spark, 'token_files')}/corpus"
    token_files.write_token_files(load_table(spark, base_dir, "documents"), path, word_tokenizer())
    return token_files.token_positions(spark, path)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by at least 85%."""
    return near_duplicates(load_table(spark, base_dir, "documents"), size=3, threshold=0.85)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mixed(load_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data: counts, a checksum of the strict spans, and all spans."""
    found = personal_spans(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("strict", "secrets"))).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    return quality_verdicts(load_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return without_repeats(load_table(spark, base_dir, "documents"))


def nearest_by_inner_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_inner_products(load_table(spark, base_dir, "embeddings"), "vec_id % 100 = 0")


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes that keep equal texts together."""
    return sharded(load_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def linked_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary part every document, and how common its links are."""
    return aligned_tokens(load_table(spark, base_dir, "documents"), *default_vocabularies()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
