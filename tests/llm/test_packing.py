from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retentio.llm import bpe, packing


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 400), max_size=60))
def test_every_token_in_one_place(tokens):
    pieces, sequences = packing.lay_out(tokens, room=64)
    for k, n in enumerate(tokens):
        at = 0
        for _, start, length, _, _ in sorted(p for p in pieces if p[0] == k):
            assert start == at
            at += length
        assert at == n
    filled = defaultdict(list)
    for _, _, length, sequence, offset in pieces:
        filled[sequence].append((offset, length))
    assert len(filled) == sequences
    for laid in filled.values():
        at = 0
        for offset, length in sorted(laid):
            assert offset == at
            at += length
        assert at == 64 or at.bit_count() == 1 and at < 64


def test_long_and_short_documents_share_sequences():
    # Four long documents and twelve short ones fill four sequences; each gets one long one.
    pieces, sequences = packing.lay_out([40] * 4 + [8] * 12, room=64)
    assert sequences == 4
    assert sorted(sequence for doc, _, _, sequence, _ in pieces if doc < 4) == [0, 1, 2, 3]


def test_pieces_hold_the_documents_tokens(spark):
    rows = [(1, "An example text. " * 900, "x"), (2, None, "x"), (3, "", None), (None, "short", "x"), (4, "same", "x"), (4, "same", "x")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)).collect()
    library = Tokenizer.from_file(bpe.tokenizer_path())
    ids = library.encode(rows[0][1], add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    first = sorted((r for r in got if r.doc_id == 1), key=lambda r: r.start)
    assert b"".join(bytes(r.ids) for r in first) == np.array(ids, "<u4").tobytes()
    assert {r.doc_tokens for r in first} == {len(ids)}
    assert [bytes(r.ids) for r in got if r.doc_id in (2, 3)] == [np.array([1], "<u4").tobytes()] * 2
    assert sum(r.length for r in got if r.doc_id == 4) == 2 * (len(library.encode("same", add_special_tokens=False).ids) + 1)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
