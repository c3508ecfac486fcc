"""Estimated likeness against exact shares of common shingles."""

import random

from pyspark.sql import functions as F

from retentio.llm import minhash


def shared(a, b):
    a, b = ({tuple(x[k:k + 5]) for k in range(max(1, len(x) - 4))} for x in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_likeness(spark):
    rng = random.Random(8)
    pairs = []
    for n in (3, 7, 12, 40, 150, 900):
        for cut in (0, 0.02, 0.1, 0.5, 1):
            for _ in range(12):
                words = [str(rng.randint(0, 10 ** 6)) for _ in range(n)]
                other = words[:n - round(n * cut)] + [str(rng.randint(0, 10 ** 6)) for _ in range(round(n * cut))]
                pairs.append((" ".join(words), "  \n".join(other)))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r.near - shared(r.a, r.b) for r in got]
    # With 128 bins the standard error is at most 0.045; texts of few shingles have fewer independent bins.
    assert max(abs(e) for e, r in zip(errors, got) if len(r.a.split()) >= 150) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.02
    assert all(r.near == 1 for r in got if r.a.split() == r.b.split())


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (None, "word " * 60_000, "x"), (5, "same text", "x"), (5, "same text", "x")]
    got = minhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(got) == 6 and all(len(r.fingerprint) == 2 * minhash.BINS for r in got)
    assert len({r.fingerprint for r in got if r.doc_id in (1, 2, 3)}) == 1
    assert len({r.fingerprint for r in got}) == 3
