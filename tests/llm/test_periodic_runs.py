"""Periodic runs against a plain search of every period, on made-up words with odd cases."""

import hashlib
import random
import re
from fractions import Fraction

from qualcube.llm.periodic_runs import periodic_runs, run_summary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(w):
    found = []
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            n = j - i + q
            smallest = not any(q % d == 0 and all(w[i + x] == w[i + x + d] for x in range(n - d)) for d in range(1, q))
            if n >= max(24, 3 * q) and smallest:
                found.append((i, n, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    w = [rng.choice("abc") for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        passage = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.choice([1, 2, 5, 8, 9, 16, 17, 33, 70]))]
        w += (passage * 7)[:rng.randrange(2 * len(passage), 6 * len(passage) + 2)] + [rng.choice("abc")] * rng.randrange(2)
    return rng.choice([" ", "\n", " \t "]).join(w) + rng.choice(["", " "])


def test_runs_match_a_search_of_every_period(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a " * 400, "Ab ab " * 12, *(made_up_text(rng) for _ in range(60))]
    rows = [(i % 60, t, "clash") for i, t in enumerate(texts)] + [(None, "x y " * 20, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    expected, summed = [], []
    for d, t, _ in rows:
        w = WORD.findall(t or "")
        runs = plain_runs(w)
        kept = " ".join(x for i, x in enumerate(w) if not any(s + q <= i < s + n for s, n, q in runs))
        expected.append((d, runs, kept))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        checksums = (hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
        summed.append((d, len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4), *checksums))
    key = lambda row: tuple(map(repr, row))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, run_summary(docs).collect()), key=key) == sorted(summed, key=key)
    assert sum(n for _, n, *_ in summed) > 40
    assert periodic_runs(docs.limit(0)).count() == 0 == run_summary(docs.limit(0)).count()
