"""Token ids of whole texts by a public tokenizer file, for use inside ``mapInArrow`` functions.

The tokenizer drops white space and never joins characters across it, so a text's ids are those
of its words, one after another. Each distinct word is encoded once and kept for later texts.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from qualcube.llm.words import ranges, split_words, word_list

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Marks that end a word: the tokenizer always parts them from the letters before them.
END_MARKS = f"([{LETTERS}])([!#$%&*,.:;?|]+)([ \\t\\n\\r]|$)"
ONE_UNIT = re.compile(f"[{LETTERS}]+|[!#$%&*,.:;?|]+")
KEPT_WORDS = 700_000
UNITS_AT_ONCE = 500


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker: later tasks find the words of earlier ones."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts word by word. ``path`` names a word-level BPE file whose last piece of each
    word carries an end-of-word suffix."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Units are whole already, so they need none of the file's slow expressions that change and split texts.
        self.units = Tokenizer.from_file(path)
        self.units.normalizer = None
        self.units.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = json.loads(self.tokenizer.to_str())["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.known: dict[str, int] = {"": 0}
        self.ids, self.lengths, self.size = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int32), 0

    def _keep(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.known)
        while self.size + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) > len(self.lengths):
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.size:self.size + len(ids)] = ids
        self.lengths[n:n + len(words)] = lengths
        self.size += len(ids)
        self.known.update(zip(words, range(n, n + len(words))))

    def _learn(self, words: list[str]) -> None:
        single = [ONE_UNIT.fullmatch(w) is not None for w in words]
        units = list(compress(words, single))
        for k in range(0, len(units), UNITS_AT_ONCE):
            part = units[k:k + UNITS_AT_ONCE]
            encoded, = self.units.encode_batch_fast([" ".join(part).lower()], add_special_tokens=False)
            ids = np.asarray(encoded.ids, dtype=np.uint32)
            self._keep(part, ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1))
        others = [w for w, one in zip(words, single) if not one]
        if others:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._keep(others, np.asarray([i for ids in found for i in ids], dtype=np.uint32), [len(ids) for ids in found])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and where each text's ids start (one entry more than
        there are texts). ``end_id`` follows each text; a null text counts as an empty one."""
        vocabulary, codes, starts = split_words(pc.replace_substring_regex(texts, END_MARKS, r"\1 \2 \3"))
        words = word_list(vocabulary)
        places = list(map(self.known.get, words))
        new = [i for i, place in enumerate(places) if place is None]
        before, size = len(self.known), self.size
        self._learn([words[i] for i in new])
        for i in new:
            places[i] = self.known[words[i]]
        word = np.array(places, np.int64)[codes]
        at = np.cumsum(self.lengths[:len(self.known)], dtype=np.int64) - self.lengths[:len(self.known)]
        length = self.lengths[word]
        text_starts = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])[starts]
        ids = self.ids[ranges(at[word], length)]
        if before > KEPT_WORDS:  # what comes this late is rare: forget it again
            for i in new:
                del self.known[words[i]]
            self.size = size
        if end_id is None:
            return ids, text_starts
        return np.insert(ids, text_starts[1:], end_id), text_starts + np.arange(len(text_starts))
