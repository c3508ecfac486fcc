"""Fingerprints and groups against plain brute force."""

import random
import re

import numpy as np
import xxhash

from retentio.llm import simhash
from retentio.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(prints):
    """prints: {id: fingerprint}; compares every pair."""
    best = {k: k for k in prints}
    moved = True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if best[b] < best[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    best[a], moved = best[b], True
    return best


def test_fingerprints_and_groups(spark):
    rng = random.Random(7)
    words = ["Ångström", "the", "CAT", "sat", "on", "mat", "very", "quiet", "É", "x1"]
    base = [" ".join(rng.choices(words, k=n)) for n in (400, 300, 60, 9)]
    texts = [None, "", " \t\n", "one", "two words", "A\x0bb\x0cc D", "long " * 700]
    for text in base:
        texts += [text, text.upper() if text.isascii() else text, text + " extra", "new " + text, text.replace("cat", "dog", 1)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, "one", "x"), (None, "one", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert len(got) == len(rows)
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got if r.doc_id is not None} == prints
    best = smallest_reachable(prints)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == best
    assert [r.component_id for r in got if r.doc_id is None] == [best[3]]


def test_links_of_random_and_clustered_fingerprints(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2 ** 63, 2 ** 63 - 1, 150, dtype=np.int64)
    prints = [int(c) for c in centres]
    for number, c in enumerate(centres):
        # The first centre gets a dense cluster, the others chains of neighbours four or five bits apart.
        for _ in range(900 if number == 0 else 3):
            flips = rng.choice(64, rng.integers(1, 4) if number == 0 else rng.integers(4, 6), replace=False)
            c = centres[0] if number == 0 else c
            for b in flips:
                c = np.int64(int(c) ^ (1 << int(b)) if b < 63 else int(c) ^ -(1 << 63))
            prints.append(int(c))
    # A pair and its neighbour that only the top bit sets apart.
    prints += [77, 77 - 2 ** 63, 78]
    prints = sorted(set(prints))
    got = connected_components(simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")))
    found = {r.node: r.component for r in got.collect()}
    best = {}
    for p in prints:
        if p not in best:
            todo = [p]
            while todo:
                q = todo.pop()
                if q not in best:
                    best[q] = p
                    todo += [x for x in prints if x not in best and ((x ^ q) % 2 ** 64).bit_count() <= 4]
    assert best[77] == 77 - 2 ** 63
    assert {p: found.get(p, p) for p in prints} == best


def test_components_of_chains_hubs_and_odd_links(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (150, 100), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
