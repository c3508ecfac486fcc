"""Toxicity scores by a string-kernel support vector machine.

Insults are written in many ways: inflected, with letters put in or left out.
Words are therefore compared by the runs of three letters they share, where a
run may skip letters at a price (a gap-weighted subsequence kernel). The
machine is solved on landmark words (Nyström's approximation), after which a
word's margin is linear in its letter runs, and each distinct word of a block
of documents is judged once. A document is as toxic as its worst word.

Labels mark whole documents, not words. The machine starts from fragments
that toxic documents have more often than chance allows, and then picks, in
turns with its own training, the worst word of each toxic document as an
example of an insult and the worst words of clean ones as counter-examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import id_and_text, slices
from retentio.session import bounded_broadcast

# The most documents to learn from, half of them toxic if there are as many.
MOST_EXAMPLES = 3000
LANDMARKS = 500
ROUNDS = 4
FEATURE_BITS = 15
# Distances of the second and third letter from the first, and how much such a run counts.
RUNS = {(1, 2): 1.0, (1, 3): 0.5, (2, 3): 0.5, (1, 4): 0.25, (2, 4): 0.25, (3, 4): 0.25}
FRAGMENT = 4
# Standard deviations by which a fragment must be commoner in toxic documents to name a first insult.
SURE = 4.5
COUNTER_EXAMPLES = 4
PENALTY = 10.0
BLOCK_BYTES = 4_000_000
# Insults written letter by letter, as in "b a d".
SPELT = re.compile(r"(?<!\S)(?:[^\W\d_]\s){2,}[^\W\d_](?!\S)")
SIGNS = re.compile(r"[\W\d_]+")


class Model(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float


def words_of(text: str) -> set[str]:
    """Distinct words in lower case; signs and digits inside a word are dropped."""
    found = {SIGNS.sub("", w) for w in set(text.lower().split())}
    found.update(re.sub(r"\s", "", m[0].lower()) for m in SPELT.finditer(text))
    found.discard("")
    return found


def letters(words: list[str], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each after one zero and followed by most - 1 more; their word and where runs may start."""
    gap = "\0" * most
    codes = np.frombuffer(("\0" + (gap + "\0").join(words) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), [len(w) + most + 1 for w in words])
    return codes, word, np.flatnonzero(codes[:len(codes) - most + 1])


def runs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each kind of run: the words that have it, the hashed runs, and what they count."""
    codes, word, at = letters(words, 5)
    at = np.union1d(at, at[codes[at - 1] == 0] - 1) if len(at) else at
    for (second, third), worth in RUNS.items():
        own = at[codes[at + third] != 0] if third > 2 else at
        mixed = (codes[own] * np.uint32(0x01000193) + codes[own + second]) * np.uint32(0x01000193) + codes[own + third]
        yield word[own], (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), worth


def margins(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The machine's margin of each word."""
    total, size = np.zeros(len(words)), np.zeros(len(words))
    for word, run, worth in runs(words) if words else ():
        total += np.bincount(word, weights[run] * worth, len(words))
        size += np.bincount(word, minlength=len(words)) * worth ** 2
    return total / np.sqrt(np.maximum(size, 1))


def features(words: list[str]) -> np.ndarray:
    out = np.zeros((len(words), 1 << FEATURE_BITS), np.float32)
    size = np.zeros(len(words))
    for word, run, worth in runs(words):
        np.add.at(out, (word, run), worth)
        size += np.bincount(word, minlength=len(words)) * worth ** 2
    return out / np.sqrt(np.maximum(size, 1))[:, None].astype(np.float32)


def machine(good: list[str], bad: list[str], rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weights of letter runs and what to add to a margin, from a squared-hinge support vector machine on landmark words."""
    pick = lambda words: [words[k] for k in rng.permutation(len(words))[:LANDMARKS // 2]]
    landmarks = features(pick(bad) + pick(good))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    words = bad + good
    seen = np.concatenate([features(words[k:k + 500]) @ landmarks.T for k in range(0, len(words), 500)]) @ root
    seen = np.hstack([seen, np.ones((len(words), 1))])
    target = np.repeat([1.0, -1.0], [len(bad), len(good)])
    # Both sides weigh alike.
    weight = PENALTY * np.repeat([len(words) / 2 / len(bad), len(words) / 2 / len(good)], [len(bad), len(good)])
    solution = np.zeros(seen.shape[1])
    for _ in range(30):
        short = target * (seen @ solution) < 1
        own = seen[short] * weight[short, None]
        better = np.linalg.solve(own.T @ seen[short] + np.eye(seen.shape[1]), own.T @ target[short])
        if np.allclose(better, solution, atol=1e-6):
            break
        solution = better
    return landmarks.T @ (root @ solution[:-1]), float(solution[-1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from the documents that labels (doc_id, toxic) marks; null texts and labels are left out.

    At most MOST_EXAMPLES documents are used, chosen by a hash of doc_id. Unless
    both kinds occur, and toxic ones share a fragment, everything scores low.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    order = F.xxhash64("doc_id")
    chosen = [marks.where(F.col("toxic") == k).orderBy(order).limit(MOST_EXAMPLES // 2) for k in (0, 1)]
    # Bounded by MOST_EXAMPLES.
    marked = docs.select("doc_id", "text").where("text is not null").join(bounded_broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sorted(marked.select(order.alias("h"), "toxic", "text").collect())
    nothing = Model(np.zeros(1 << FEATURE_BITS), 1.0, -3.0)
    toxic = np.array([r.toxic for r in rows], bool)
    if not toxic.any() or toxic.all():
        return nothing
    number: dict[str, int] = {}
    held = [np.array([number.setdefault(w, len(number)) for w in sorted(words_of(r.text))], np.int64) for r in rows]
    words, doc, own = list(number), np.repeat(np.arange(len(held)), list(map(len, held))), np.concatenate(held)

    # Fragments by how much commoner they are in toxic documents.
    codes, word, at = letters(words, FRAGMENT)
    at = at[codes[at + FRAGMENT - 1] != 0]
    fragment = np.zeros(len(at), np.uint64)
    for k in range(FRAGMENT):
        fragment = fragment * np.uint64(0x110000) + codes[at + k]
    fragment = np.unique(fragment, return_inverse=True)[1].astype(np.int64)
    starts = np.searchsorted(word[at], np.arange(len(words) + 1))
    count = np.diff(starts)[own]
    each = fragment[np.repeat(starts[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    pair = np.unique(np.repeat(doc, count) * (fragment.max(initial=0) + 1) + each)
    where, which = np.divmod(pair, fragment.max(initial=0) + 1)
    among = np.stack([np.bincount(which[toxic[where] == k], minlength=fragment.max(initial=0) + 1) for k in (False, True)])
    size = np.array([(~toxic).sum(), toxic.sum()])
    share = among.sum(axis=0) / size.sum()
    excess = (among[1] / size[1] - among[0] / size[0]) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / size).sum())
    score = np.full(len(words), -np.inf)
    np.maximum.at(score, word[at], excess[fragment])
    score -= SURE

    rng, weights = np.random.default_rng(0), nothing.weights
    sizes = np.array(list(map(len, held)))
    first, clean, bad = np.cumsum(sizes) - sizes, ~toxic & (sizes > 0), toxic & (sizes > 0)
    counter: set[int] = set()
    for _ in range(ROUNDS):
        ranked = own[np.lexsort((-score[own], doc))]
        insults = sorted({int(w) for w in ranked[first[bad]] if score[w] > 0})
        for k in range(COUNTER_EXAMPLES):
            counter.update(ranked[first[clean & (sizes > k)] + k].tolist())
        counter.update(rng.choice(own[~toxic[doc]], 2000).tolist() if (~toxic[doc]).any() else [])
        usual = sorted(counter - set(insults))
        if not insults or not usual:
            break
        weights, bias = machine([words[k] for k in usual], [words[k] for k in insults], rng)
        score = margins(words, weights) + bias
    if not weights.any():
        return nothing
    # A document's chance of being toxic, from the margin of its worst word.
    top = np.full(len(rows), -1.0)
    np.maximum.at(top, doc, margins(words, weights)[own])
    data, line = np.stack([top, np.ones(len(top))], axis=1), np.array([1.0, 0.0])
    for _ in range(200):
        chance = 1 / (1 + np.exp(-np.clip(data @ line, -50, 50)))
        step = np.linalg.solve((data.T * (chance * (1 - chance))) @ data + 0.05 * np.eye(2), data.T @ (toxic - chance) - 0.05 * line)
        # Full steps may overshoot when a line parts the documents cleanly.
        line = line + step / max(1.0, abs(step).max())
        if abs(step).max() < 1e-6:
            break
    return Model(weights, *line.tolist())


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) of every whole text. Null, empty and wordless texts score like one harmless word."""
    docs = id_and_text(docs)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = known.value
        for batch in slices(batches, "text", BLOCK_BYTES):
            held = [words_of(t) for t in batch.column("text").to_pylist()]
            words = list(set().union(*held))
            margin = dict(zip(words, margins(words, weights).tolist()))
            top = np.array([max(map(margin.__getitem__, own), default=-1.0) for own in held])
            score = 1 / (1 + np.exp(-np.clip(slope * top + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.mapInArrow(blocks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
