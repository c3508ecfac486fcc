"""Counts against plain Python, and the verdict on made-up good and bad pages."""

import random
import re
from collections import Counter

from retentio.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_counts(spark):
    rng = random.Random(2)
    few = ["a", "b", "é😀", "c#", "\n", "\t", "\x0b", "|", " ", " "]
    texts = [None, "", " ", "\n\n", "x", "one two\none two\n \n \none two", "w " * 7, "w " * 8, "w " * 9, "w " * 30_000]
    texts += [" ".join(rng.choices(few, k=rng.randint(1, 120))) for _ in range(150)] + [" ".join(map(str, range(40))) * 2]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = quality.judge(docs, docs.limit(0)).collect()
    assert len(got) == len(rows)
    for row in got:
        expected = plain("x" if row.doc_id is None else texts[row.doc_id])
        assert {k: row[k] for k in expected} == expected, row
        failed = expected["n_words"] < 20 or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        assert (row.base_failed, row.kept, row.log_ratio) == (failed, not failed, 0.0)


def test_pages_unlike_the_trusted_ones_go(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(300)]
    good = [(k, " ".join(rng.choices(vocabulary, k=200)) + ".") for k in range(120)]
    bad = [(1000 + k, " ".join(w + "!!" for w in rng.choices(vocabulary, k=200))) for k in range(15)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    trusted = docs.where("doc_id < 60").union(docs.where("doc_id = 3"))
    kept = {r.doc_id for r in quality.judge(docs, trusted).where("kept").collect()}
    assert kept == {k for k, _ in good}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge(docs, docs).collect() == []
