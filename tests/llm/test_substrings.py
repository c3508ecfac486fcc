"""Removed passages against a count of every 200-byte string."""

import random
from collections import Counter

from retentio.llm import substrings


def expected(texts):
    size = substrings.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[k:k + size] for x in data for k in range(len(x) - size + 1))
    out = []
    for x in data:
        gone = bytearray(len(x))
        for k in range(len(x) - size + 1):
            if seen[x[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        out.append(bytes(b for b, g in zip(x, gone) if not g))
    return out


def test_against_every_string(spark):
    rng = random.Random(9)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [fresh(n) for n in (150, 199, 201, 260, 700)]
    texts = [None, "", "short", "x" * 199, "y" * 230, "ab" * 400, fresh(5000)]
    for _ in range(60):
        parts = [fresh(rng.randint(0, 400))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 60)
            parts += [passage[cut:], fresh(rng.randint(0, 300))]
        texts.append("".join(parts))
    texts += [texts[20], texts[20][:300] + "!" + texts[20][300:], texts[6][100:420] + texts[6][90:600]]
    rows = [(k, t, "x", k) for k, t in enumerate(texts)]
    # A repeated row, rows without doc_id, and one doc_id with two texts.
    rows += [rows[10], (None, texts[11], "x", -1), (None, fresh(300), "x", -2), (12, fresh(300), "x", -3)]
    got = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string, place int"), ("place",)).collect()
    assert sorted((r.place, bytes(r.rest)) for r in got) == sorted((row[3], rest) for row, rest in zip(rows, expected([r[1] for r in rows])))
    assert all(r.n_bytes - len(r.rest) == sum(s.end - s.start for s in r.spans) for r in got)


def test_a_notice_on_every_page_is_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 20)
    gathered = []
    compared = substrings.compared
    monkeypatch.setattr(substrings, "compared", lambda docs, edges: gathered.append(edges) or compared(docs, edges))
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    short, long = fresh(150), fresh(230)
    texts = [fresh(rng.randint(50, 300)) + notice + fresh(rng.randint(50, 300)) for notice in (short, long) for _ in range(60)]
    texts += [fresh(80) + texts[3][40:330] + fresh(60), fresh(500), texts[70]]
    got = substrings.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(r.rest) for r in sorted(got, key=lambda r: r.doc_id)] == expected(texts)
    assert max([r["count"] for edges in gathered for r in edges.groupBy("anchor").count().collect()], default=0) <= 20


def test_long_text_in_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 700)
    rng = random.Random(1)
    first = "".join(rng.choices("abcdefgh", k=6000))
    texts = [first, "?" * 90 + first[1000:4000], first[3500:3800] + "z" * 60]
    got = substrings.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [bytes(r.rest) for r in sorted(got)] == expected(texts)


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_characters_stay_whole(spark):
    # The passages start and end inside characters that share a byte, and a text may hold U+FFFD of its own.
    passage = "p" * 99 + "é" + "q" * 99
    texts = ["one \ufffd \u00e9" + passage + "\u0429", "two \u0129" + passage + "\u0428", "\ufffd"]
    made = substrings.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), whole=True)
    got = {r.doc_id: bytes(r.rest).decode() for r in made.collect()}
    assert got == {0: "one \ufffd ", 1: "two ", 2: "\ufffd"}
