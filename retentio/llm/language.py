"""Language identification with a string kernel.

Two texts are alike as far as the same character n-grams of one to three
characters occur in both, however often: the blended-spectrum presence kernel.
A one-versus-rest kernel ridge regression per language is solved on a set of
landmark texts (Nyström's approximation). A score is then linear in the
n-grams present, so whole batches of texts are scored by one matrix product.

N-grams that no example holds have no weight, so scores don't tell whether a text
is in any of the languages at all. The share of its n-grams that examples hold does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.texts import id_and_text, slices

# N-grams are told apart by a hash of so many bits.
FEATURE_BITS = 15
LONGEST = 3
# The most texts to learn from, over all languages; languages share them evenly.
MOST_EXAMPLES = 1600
LANDMARKS = 320
RIDGE = 0.1
# An n-gram is familiar if so many examples hold it; one alone may be a slip.
FAMILIAR_IN = 2
# Texts with a smaller share of familiar n-grams are in another language, unless examples are so few that they are strange to each other.
LEAST_FAMILIAR = 0.8
UNDETERMINED = "und"
BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 128
# Characters hashed at a time, so that a very long text needs no more memory.
WINDOW = 1_000_000


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    # 1 for each familiar n-gram, and the share of them that a text in one of the languages has at least.
    known: np.ndarray
    least_familiar: float


def present(texts: list[str]) -> np.ndarray:
    """A row for each text with 1 for every n-gram that occurs in it. Case, digits and signs don't count."""
    gap = " " * (LONGEST - 1)
    parts = [gap + t.lower() for t in texts]
    codes = np.frombuffer(("".join(parts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) for p in parts])
    out = np.zeros(len(texts) << FEATURE_BITS, np.uint8)
    for at in range(0, len(codes) - len(gap), WINDOW):
        own = codes[at:at + WINDOW + len(gap)].copy()
        own[(own < ord("a")) | (own > ord("z")) & (own < 128)] = ord(" ")
        n = len(own) - len(gap)
        row = np.searchsorted(ends, np.arange(at, at + n), side="right").astype(np.int64) << FEATURE_BITS
        gram = np.zeros(n, np.uint32)
        for k in range(LONGEST):
            gram = gram * np.uint32(0x01000193) + own[k:k + n] + np.uint32(1)
            out[row + ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))] = 1
    return out.reshape(len(texts), -1)


def fit(examples: DataFrame) -> Model:
    """Learns from doc_id, text and lang of the given documents; rows without a text or lang are left out.

    At most MOST_EXAMPLES texts are used, chosen by a hash of doc_id. Without any example the model knows no language.
    """
    examples = examples.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    n = examples.agg(F.count_distinct("lang")).first()[0]
    chosen = examples.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, MOST_EXAMPLES // max(1, n)))
    # Bounded by MOST_EXAMPLES.
    chosen = F.broadcast(chosen.select("doc_id").distinct())
    rows = sorted(examples.join(chosen, "doc_id", "left_semi").select(F.xxhash64("doc_id").alias("h"), "text", "lang").collect())
    languages = sorted({r.lang for r in rows})
    if not rows:
        return Model([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    grams = np.concatenate([present([r.text for r in rows[k:k + BLOCK_ROWS]]) for k in range(0, len(rows), BLOCK_ROWS)]).astype(np.float32)
    held_by = grams.sum(axis=0)
    # Each example is judged by the others: its own n-grams need one holder more.
    among_others = grams @ (held_by > FAMILIAR_IN).astype(np.float32) / grams.sum(axis=1)
    least = max(0.0, min(LEAST_FAMILIAR, 1 - 2 * (1 - float(np.quantile(among_others, 0.01)))))
    grams /= np.sqrt(grams.sum(axis=1, keepdims=True))
    landmarks = grams[:LANDMARKS]
    kernel, among = grams @ landmarks.T, landmarks @ landmarks.T
    target = np.array([[1.0 if r.lang == x else -1.0 for x in languages] for r in rows])
    # Languages count alike, whatever their number of examples.
    share = (target > 0) @ (1 / (target > 0).sum(axis=0))[:, None]
    weighted = kernel * share * len(rows) / len(languages)
    # A little on the diagonal keeps repeated landmarks solvable.
    solution = np.linalg.solve(weighted.T @ kernel + RIDGE * (among + 1e-3 * np.eye(len(among))), weighted.T @ target)
    return Model(languages, (landmarks.T @ solution).astype(np.float32), (held_by >= FAMILIAR_IN).astype(np.float32), least)


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score, familiar (both 0 to 1) of every whole text.

    familiar is the share of the text's n-grams that the model knows; below its least_familiar
    the text is in none of its languages, and lang_pred only names the one most like it.
    A null text and a text without any letter are UNDETERMINED with score 0, and so is
    everything if the model knows no language. Ties go to the first language by name.
    """
    docs = id_and_text(docs)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, grams_known, _ = known.value
        names = np.array([*languages, UNDETERMINED], object)
        for block in slices(batches, "text", BLOCK_BYTES):
            for at in range(0, block.num_rows, BLOCK_ROWS):
                batch = block.slice(at, BLOCK_ROWS)
                texts = batch.column("text").to_pylist()
                best, score, familiar = np.full(len(texts), len(languages)), np.zeros(len(texts)), np.zeros(len(texts))
                rows = np.flatnonzero([any(map(str.isalpha, t)) for t in texts])
                if len(rows) and languages:
                    grams = present([texts[k] for k in rows]).astype(np.float32)
                    n = grams.sum(axis=1)
                    scores = grams @ weights / np.sqrt(n)[:, None]
                    familiar[rows] = grams @ grams_known / n
                    best[rows], score[rows] = scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(familiar)],
                                                 ["doc_id", "lang_pred", "score", "familiar"])

    return docs.mapInArrow(blocks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, familiar double")
