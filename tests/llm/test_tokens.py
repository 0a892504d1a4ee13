"""The word-by-word encoder gives the ids that the tokenizer gives for whole texts."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from ledgerline.llm import tokens

#: Pieces of made-up texts: letters with several spellings, white space of all kinds, marks, special tokens.
PIECES = ["a", "B", "é", "é", "Σ", "İ", "ß", "日", "1", ",", ".", "'s", "'", "***", "́", " ", " ", "\n", "\t", "\x1c", "\xa0", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cached", [3, 100_000])
def test_ids_equal_those_of_whole_texts(name, cached, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", cached)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pick = random.Random(7)
    texts = ["", " ", "\n\n a", "don't I'LL x's", *("".join(pick.choices(PIECES, k=pick.randint(1, 14))) for _ in range(5000))]
    whole = Tokenizer.from_file(path)
    encoder = tokens.WordTokenizer(path)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert array("I", ids).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_held_are_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    encoder = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode([" ".join(f"w{i}x" for i in range(5000))])
    assert len(encoder._words) <= 50 and len(encoder._words._old) <= 50
