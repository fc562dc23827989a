"""Piece encoding, spans and decoding against the sentencepiece library."""
import hashlib
import os
import random

import pytest

from riskframe.llm import queries
from riskframe.llm.pieces import PieceEncoder, encode_pieces, load_model

sentencepiece = pytest.importorskip("sentencepiece")
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Fragments that are put together at random.
PARTS = ["a", "bc", "the", "ing", " th", " ", "  ", "\n", "\t", "1", "é", "é", "漢", "😀", "'s", "\x1f", "\x85", "　", " ", "▁",
         "</s>", "<0x41>", "<unk>", "\x00", "ﬁ", "①", "ｶﾞ", "½", "​", "zz"]


def model_with(rule: str | None, **flags) -> bytes:
    """The model file, or the same pieces with one of the library's own character maps."""
    with open(PATH, "rb") as f:
        model = f.read()
    if rule is None:
        return model
    rules = sentencepiece.SentencePieceNormalizer(rule_name=rule, **flags).serialized_normalizer_spec()
    size, header = len(rules), bytearray([3 << 3 | 2])
    while size > 127:
        header.append(size & 127 | 128)
        size >>= 7
    return model + bytes([*header, size]) + rules


@pytest.mark.parametrize("rule, squeeze", [(None, False), ("nmt_nfkc", True), ("nmt_nfkc_cf", False), ("identity", True)])
def test_equals_the_library(rule, squeeze):
    model = model_with(rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model), random.Random(5)
    texts = ["", " ", "   ", "a" * 300, " " * 77, "▁▁a", *["".join(rng.choices(PARTS, k=rng.randrange(1, 50))) for _ in range(1500)]]
    for text in texts:
        ids, begins, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text
        assert encoder.decode(ids.tolist()) == library.decode(ids.tolist()), text
        raw, pieces = text.encode(), library.encode(text, return_type="proto").pieces
        assert [raw[a:b].decode() for a, b in zip(begins[:-1], ends[:-1])] == [p.surface for p in pieces], text
        assert begins[-1] == ends[-1] == len(raw)


def test_bytes_that_are_no_text_decode_like_the_library():
    model = model_with(None)
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model), random.Random(6)
    for _ in range(500):
        ids = [rng.choice(encoder.byte_ids) if rng.random() < 0.5 else rng.randrange(3, 32000) for _ in range(8)]
        assert encoder.decode(ids) == library.decode(ids), ids


def test_a_very_long_word():
    word = "".join(random.Random(7).choices("abcdefghij", k=200_000))
    assert PieceEncoder(model_with(None)).encode(word)[0].tolist() == sentencepiece.SentencePieceProcessor(model_file=PATH).encode(word, add_eos=True)


def test_odd_tables(spark, scratch):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = [(1, "The river, the 漢 stone."), (2, None), (3, ""), (4, "x  y " * 20_000), (1, "The river, the 漢 stone."), (None, "a")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts], "doc_id bigint, text string, ids string")
    found = encode_pieces(docs, load_model(spark, PATH))
    assert dict(found.dtypes)["ids"] == "array<int>"
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in found.collect()), key=key) == sorted(
        ((i, library.encode(t or "", add_eos=True), t or "") for i, t in texts), key=key)
    assert encode_pieces(docs.limit(0), load_model(spark, PATH)).count() == 0

    docs.write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(i, len(ids), sha(" ".join(map(str, ids))), sha(t or "")) for i, t in texts for ids in [library.encode(t or "", add_eos=True)]}
    assert set(map(tuple, queries.piece_digests(spark, scratch).collect())) == expected
