"""Aligned tokens against a plain alignment with the vocabularies' own libraries, on made-up texts with odd cases."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from qualcube.llm.token_alignment import aligned_tokens, default_vocabularies


def byte_characters():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    folder, byte_of = os.environ["TOKENIZER_DIR"], byte_characters()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            found.append((0, 0, []))
            continue
        groups, done_a, done_b = [([], [])], 0, 0
        left_a, left_b = a[::-1], b[::-1]
        while left_a or left_b:
            side = left_a if left_a and done_a <= done_b else left_b
            i, token = side.pop()
            groups[-1][side is left_b].append(i)
            done_a, done_b = (done_a + len(token), done_b) if side is left_a else (done_a, done_b + len(token))
            if done_a == done_b and (left_a or left_b):
                groups.append(([], []))
        found.append((len(a), len(b), groups))
    return found


def test_alignment_matches_a_plain_one(spark):
    rng = random.Random(9)
    words = "straße naïve 东京 12345 it's  \n\t🙂👍 <|endoftext|> <0x41> http://a.b/c internationalisation é é ...".split(" ")
    texts = [None, "", " ", "a", "▁", "</s>", "ﬁ", "x" * 3000, " lead", "\u0000", *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40))]
    texts += texts[-2:] * 3
    docs = spark.createDataFrame([(i % 45, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, block int").repartition(5)
    aligned = plain_alignment([*texts, "a"])
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in aligned]
    held = Counter(pair for own in links for pair in own)
    most = {a: max(n for (x, _), n in held.items() if x == a) for a in {a for a, _ in held}}
    expected = []
    for d, (n_a, n_b, groups), own in zip([*(i % 45 for i in range(len(texts))), None], aligned, links):
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((d, n_a, n_b, len(groups), own.total(), hashlib.sha256(listed.encode()).hexdigest() if groups else "",
                         sum(n for (a, b), n in own.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in own.items())))
    got = aligned_tokens(docs, *default_vocabularies())
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert sum(n > 0 for _, n, *_ in expected) > 40
    assert aligned_tokens(docs.limit(0), *default_vocabularies()).count() == 0
