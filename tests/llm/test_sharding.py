"""Balanced shards on small made-up documents: all rows placed, sizes even, equal texts together where they fit."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qualcube.llm.sharding import sharded


def shards_of(spark, texts, n_shards, **options):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharded(docs.repartition(5), n_shards, **options).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(n_shards))
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    return {r.doc_id: r.shard for r in rows}, [sizes[s] for s in range(n_shards)]


def test_equal_texts_share_a_shard_and_sizes_are_even(spark):
    rng = random.Random(10)
    texts = [f"{i} " + "é" * rng.randrange(300) for i in range(2500)] + [f"copy {i % 100} " * 20 for i in range(500)] + [None, None, ""]
    shard, sizes = shards_of(spark, texts, 6)
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(len({shard[2500 + i] for i in range(k, 500, 100)}) == 1 for k in range(100))


def test_a_text_held_by_most_documents_is_spread(spark):
    texts = ["the same words " * 10] * 2000 + [f"other {i} " * 5 for i in range(1500)]
    shard, sizes = shards_of(spark, texts, 8)
    assert max(sizes) - min(sizes) < 0.03 * max(sizes)
    held = Counter(shard[i] for i in range(2000))
    assert sum(n for _, n in held.most_common(7)) > 0.95 * 2000


@pytest.mark.parametrize("texts", [[], [None], ["x" * 5000, "a", "b", "c"], ["same"] * 40])
def test_odd_tables(spark, texts):
    _, sizes = shards_of(spark, texts, 3)
    largest = max([len(t or "") + 8 for t in texts], default=0)
    assert max(sizes) - min(sizes) <= max(largest, 0.5 * max(sizes))


def test_other_links(spark):
    texts = [f"{i % 50} {i}" for i in range(1000)]
    shard, sizes = shards_of(spark, texts, 4, link=F.split("text", " ")[0])
    assert max(sizes) - min(sizes) < 0.05 * max(sizes)
    assert sum(len({shard[i] for i in range(k, 1000, 50)}) == 1 for k in range(50)) >= 40
