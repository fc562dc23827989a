"""Encoding and decoding against the tokenizers library."""
import hashlib
import os
import random

import pytest
from riskframe.llm import queries
from riskframe.llm.bpe import BytePairEncoder

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_library_on_odd_texts():
    encoder = BytePairEncoder(open(PATH, encoding="utf-8").read())
    library = tokenizers.Tokenizer.from_file(PATH)
    rng = random.Random(3)
    letters = ["a", "bc", "the", " ", "  ", "\n", "\t", "1", "é", "漢", "😀", "'s", "'", "\x1f", "\x85", "　", "​", "<|endoftext|>", "zz"]
    texts = ["", " ", "a" * 300, "x<|endoftext|>y", *["".join(rng.choices(letters, k=50)) for _ in range(500)]]
    for text, (number, ids) in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert (number, ids) == (len(expected), ",".join(map(str, expected)))
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_long_words_equal_the_library():
    encoder = BytePairEncoder(open(PATH, encoding="utf-8").read())
    library = tokenizers.Tokenizer.from_file(PATH)
    rng = random.Random(4)
    words = ["a" * 5001, "ab" * 400, *["".join(rng.choices(letters, k=n)) for n in (99, 101, 150, 3000, 200_000) for letters in ("abcdefghijklmnopqrstuvwxyz", "étaoin漢")]]
    for word in words:
        (_, ids), = encoder.encode([word])
        assert ids == ",".join(map(str, library.encode(word, add_special_tokens=False).ids))
