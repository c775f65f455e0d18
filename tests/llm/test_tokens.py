"""Words are encoded apart from their texts, and must get the ids that the tokenizer gives them."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from qualcube.llm.tokens import WordTokenizer
from qualcube.llm.words import word_list


def test_units_get_the_ids_of_the_whole_tokenizer():
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Été ÇANMENT naïve Straße ÿ Øre", "WORD, Word; word... ?! ** |", "don't 3.5 x2 İx éte", "", None, " ".join(f"Mot{'a' * (i % 9)}é" for i in range(1200))]
    words = WordTokenizer(tokenizer_path)
    ids, starts = words.encode(pa.array(texts))
    whole = Tokenizer.from_file(tokenizer_path)
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected
    # Letters and marks need neither normalizing nor splitting by expressions.
    assert words.units.normalizer is None


@pytest.mark.parametrize("words", [[], [""], ["a"], ["", "é", " b", "日本"]])
def test_word_list_keeps_every_word(words):
    assert word_list(pa.array(words, pa.string())) == words
