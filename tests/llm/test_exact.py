"""Copies against a plain dictionary of texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from retentio.llm import exact


def plain(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("rows_per_filter", [exact.ROWS, 40])
def test_against_a_dictionary(spark, monkeypatch, rows_per_filter):
    monkeypatch.setattr(exact, "ROWS", rows_per_filter)
    # Few buckets, so that bits are shared by chance as well.
    monkeypatch.setattr(exact, "BUCKETS", 2)
    texts = [None, "", "Same", "sAME", "same ", "É", "é", "long " * 50_000, "LONG " * 50_000] + ["hot"] * 100 + [f"Text {k // 2 if k < 60 else k}" for k in range(160)]
    rows = [(k, t, "x", k) for k, t in enumerate(texts)]
    # Repeated rows and rows without doc_id.
    rows += [rows[3], (None, "same", "x", -1), (None, "only here", "x", -2)]
    groups = defaultdict(list)
    for k, t, _, _ in rows:
        groups[plain(t)].append(k)
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(5)
    got = exact.copies(docs, ("n",)).collect()
    assert sorted((r.n, r.doc_id or -9) for r in got) == sorted((n, k or -9) for k, _, _, n in rows)
    text = {n: plain(t) for _, t, _, n in rows}
    for r in got:
        same = groups[text[r.n]]
        assert r.digest == hashlib.sha256(text[r.n].encode()).digest()
        assert (r.keep_id, r.group_size) == (max((k for k in same if k is not None), default=None), len(same))
        assert r.doc_id == r.keep_id or not r.kept
    assert sorted(text[r.n] for r in got if r.kept) == sorted(groups)
    left = exact.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(plain(r.text) for r in left.collect()) == sorted(groups)


def test_few_unique_texts_are_grouped(spark, monkeypatch):
    found = []
    tested = exact.tested
    monkeypatch.setattr(exact, "tested", lambda rows, parts: found.append(tested(rows, parts)) or found[0])
    docs = spark.createDataFrame([(k, f"text {k % 9000}") for k in range(10_000)], "doc_id long, text string")
    assert exact.copies(docs).where("group_size = 1").count() == 8000
    assert 2000 <= found[0].where("maybe").count() < 2010


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact.copies(docs).collect() == [] and exact.without_copies(docs).collect() == []
