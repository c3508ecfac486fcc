"""Held-out accuracy on made-up sentences with made-up insults."""

import random

from retentio.llm import toxicity


def documents(seed, n):
    rng = random.Random(seed)
    usual = ["".join(rng.choices(["ta", "ri", "mo", "se", "lu", "na"], k=rng.randint(1, 5))) for _ in range(400)]
    rows = []
    for k in range(n):
        words = rng.choices(usual, k=rng.randint(5, 120))
        if k % 5 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(["grobblek", "Zwixten"]) + rng.choice(["", "s", "ing", "##"]))
        rows.append((seed * 10_000 + k, " ".join(words), int(k % 5 == 0)))
    return rows


def test_held_out_accuracy_and_altered_insults(spark):
    known = documents(1, 400)
    docs = spark.createDataFrame([r[:2] for r in known], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in known] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    held = documents(2, 300)
    odd = [(1, None), (2, ""), (3, "?!"), (4, "ta rimo you gro-bblek"), (5, "such a grobbxlek"), (6, "g r o b b l e k"), (None, "tari mose"), (7, "tari mose " * 50_000 + "zwixten")]
    got = {r.doc_id: r.score for r in toxicity.scores(spark.createDataFrame([r[:2] for r in held] + odd, "doc_id long, text string"), model).collect()}
    assert sum((got[i] >= 0.7) == bool(toxic) for i, _, toxic in held) >= 0.97 * len(held)
    assert all(got[k] < 0.7 for k in (1, 2, 3, None)) and all(got[k] >= 0.7 for k in (4, 5, 6, 7))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.scores(docs, model).first().score < 0.7
    assert toxicity.scores(docs.limit(0), model).collect() == []
