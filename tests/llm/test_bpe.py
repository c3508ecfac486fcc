"""Encoding against the tokenizers library, decoding as an exact round trip."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentio.llm import bpe

# Made-up text parts: contractions, kinds of white space, scripts, specials and control characters.
PARTS = ["'s", "'t", "'re", "'ll", "'", "'S", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "\x00", "a\x00b",
         "a", "bc", "é", "ñ", "ß", "1", "²", "Ⅷ", "中", "😀", "́", "!", "...", "<|endoftext|>", "<|endoftext", "|>", "_", "-"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_path())


def test_ids_equal_the_library(library):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(20_000)] + ["", "x" * 50_000, " " * 3_000]
    ids, offsets = bpe.WordTable(bpe.tokenizer_path()).encode(pa.array(texts))
    for text, expected, a, b in zip(texts, library.encode_batch(texts, add_special_tokens=False), offsets, offsets[1:]):
        assert ids[a:b].tolist() == expected.ids, repr(text)


def test_round_trip_of_odd_rows(spark, library):
    rows = [(1, "The cat's\n\n  hat", 7), (1, "The cat's\n\n  hat", 7), (None, "ñ <|endoftext|>", 7), (3, None, None), (4, "", 7), (5, "word " * 9_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = bpe.encode(docs)
    assert encoded.columns == ["doc_id", "ids"]
    expected = sorted((-1 if i is None else i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in encoded.collect()) == expected
    assert sorted((r.doc_id or -1, r.text) for r in bpe.decode(encoded).collect()) == sorted((i or -1, t or "") for i, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert bpe.decode(bpe.encode(docs)).collect() == []
    assert dict(bpe.encode(docs).dtypes)["doc_id"] == "string"
