"""Roots and proofs against a tree built level by level in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.llm import merkle


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_digest(*values):
    return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([hashed(out[-1][k:k + 16]) for k in range(0, len(out[-1]), 16)])
    return out


def path(tree, at):
    for nodes in tree[:-1]:
        run = at // 16 * 16
        yield "".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])
        at //= 16


@pytest.mark.parametrize("height", [1, 2, 3, 4])
def test_layout_uses_every_place_once_and_keeps_subtrees_together(height):
    def families(level, first, count):
        return merkle.family_place(height, level, np.arange(first, first + count))

    places = np.sort(np.concatenate([families(level, 0, 16 ** (height - level - 1)) for level in range(height)]))
    assert (places == np.arange(0, merkle.size(height), 16)).all()
    low = merkle.lower_half(height)
    for number in range(3 if low < height else 0):
        own = np.concatenate([families(level, number * 16 ** (low - level - 1), 16 ** (low - level - 1)) for level in range(low)])
        assert own.max() - own.min() == merkle.size(low) - 16


def test_against_a_plain_tree(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("big", 4200), (None, 300), ("é", 17), ("b", 16), ("B", 1), ("", 2), *((f"host{k}", 1) for k in range(15))):
        rows += [(rng.randint(0, 10 ** 9), source, "text " * rng.randint(0, 3), "x") for _ in range(n)]
    # Repeated rows, rows without doc_id and an empty text.
    rows += [rows[0], rows[0], (None, "b", "x", "x"), (None, "b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, node string").repartition(7)
    got = merkle.manifest(docs.withColumn("leaf", merkle.digest("doc_id", "source", "text")), ("source", "text", "node"))

    sources = defaultdict(list)
    for doc_id, source, text, _ in rows:
        sources[source].append((doc_id is not None, doc_id, plain_digest(doc_id, source, text)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for *_, leaf in sorted(sources[s], key=lambda r: (r[0], r[1] or 0, r[2]))]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    assert got.root == top[-1][0]

    want = sorted((s or "-", leaf, trees[s][-1][0], [*path(trees[s], k), *path(top, names.index(s))]) for s in names for k, leaf in enumerate(trees[s][0]))
    found = merkle.proofs(got).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.source or "-", r.leaf, r.subroot, [tuple(p) for p in r.path]) for r in found) == want
    assert all(r.folded == got.root for r in found)


def test_changed_rows_do_not_prove(spark):
    docs = spark.createDataFrame([(k, "a", f"t{k}") for k in range(40)], "doc_id long, source string, text string")
    received = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    leaves = docs.select("*", merkle.digest("doc_id", "text").alias("leaf"), merkle.digest("doc_id", received).alias("received"))
    made = merkle.manifest(leaves, ("received",))
    found = merkle.proofs(made).withColumn("folded", merkle.folded(F.col("received"), F.col("path"))).collect()
    assert [r.doc_id for r in found if r.folded != made.root] == [7]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(5, None, "x")], "doc_id long, source string, leaf string")
    made = merkle.manifest(one)
    assert made.root == "x" and [(r.subroot, r.path) for r in merkle.proofs(made).collect()] == [("x", [])]
    made = merkle.manifest(one.limit(0))
    assert made.root is None and merkle.proofs(made).collect() == []
