"""Near-duplicate documents by SimHash, found through anchor points.

Fingerprints of 64 bits link when few bits differ. Comparing all of them is
out of the question, so they meet at anchors: the codewords of a covering
code, such that every bit string lies within the code's covering radius of
one. A fingerprint goes to every anchor within that radius plus the allowed
distance. Of two linked fingerprints, the anchor nearest to one is then always
among the anchors of the other, and comparing per anchor finds every link.

A code over all 64 bits would need too many copies. The bits are cut in two
bands with a code each: when at most four bits differ, the low band differs
in one bit at most or the high band in two at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.llm.texts import id_and_text, slices, staged, text_buffers

WORDS = 4
SEED = 42
MOST_BITS = 4
BLOCK_BYTES = 2_000_000
# Shingles hashed at a time, so that a very long text needs little more memory than its words.
SHINGLES = 25_000
# Groups at an anchor up to this size are compared member by member, larger ones cluster by cluster.
SMALL_GROUP = 12


class Band(NamedTuple):
    """Bits of the fingerprint that share a code, and how many of them may differ."""

    shift: int
    width: int
    differ: int


BANDS = (Band(0, 33, 1), Band(33, 31, 2))
# A Hamming code's checks; any string is within one bit of a codeword.
CHECKS = 5
RADIUS = 1


def fingerprint(text: bytes) -> int:
    """The majority bits of the hashes of all word shingles, as a signed number; zero without words."""
    import xxhash

    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    last = ends[min(WORDS, len(ends)) - 1:]
    digest = xxhash.xxh64_digest
    counts = np.zeros((8, 8), np.uint64)
    for at in range(0, len(last), SHINGLES):
        pairs = zip(starts[at:at + SHINGLES].tolist(), last[at:at + SHINGLES].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in pairs]), ">u8").astype(np.uint64)
        # Eight counters of one byte share a word; they are read out before they can overflow.
        lanes = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & np.uint64(0x0101010101010101)
        counts += np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1).view(np.uint8).reshape(8, -1, 8).sum(axis=1)
    return int(np.packbits(counts.T.ravel() * 2 > len(last), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (long) of every whole text. Null, empty and wordless texts get zero."""
    docs = id_and_text(docs)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            raw, cuts = data.tobytes(), offsets.tolist()
            prints = pa.array([fingerprint(raw[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return docs.mapInArrow(blocks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class Anchors:
    """The anchors of one band: which codewords lie within reach of a bit string."""

    def __init__(self, band: Band, number: int):
        self.band, self.number = band, number
        checks = [k % (2 ** CHECKS - 1) + 1 for k in range(band.width)]
        # The check bits that each byte of the band adds up to.
        self.table = np.array([[reduce(xor, (checks[8 * k + j] for j in range(8) if v >> j & 1 and 8 * k + j < band.width), 0)
                                for v in range(256)] for k in range((band.width + 7) // 8)], np.uint8)
        found: list[list[int]] = [[] for _ in range(2 ** CHECKS)]
        for n in range(RADIUS + band.differ + 1):
            for bits in combinations(range(band.width), n):
                found[reduce(xor, (checks[k] for k in bits), 0)].append(sum(1 << k for k in bits))
        #: For each value of the check bits, the changes that lead to a codeword, smallest first.
        self.changes = [np.array(x, np.uint64) for x in found]
        self.nearest = np.array([x[0] for x in found], np.uint64)

    def _part(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = (prints.view(np.uint64) >> np.uint64(self.band.shift)) & np.uint64((1 << self.band.width) - 1)
        check = np.zeros(len(part), np.uint8)
        for k, table in enumerate(self.table):
            check ^= table[(part >> np.uint64(8 * k)) & np.uint64(255)]
        return part, check

    def _key(self, codeword: np.ndarray) -> np.ndarray:
        return ((codeword << np.uint64(1)) | np.uint64(self.number)).view(np.int64)

    def home(self, prints: np.ndarray) -> np.ndarray:
        """The nearest anchor of each fingerprint."""
        part, check = self._part(prints)
        return self._key(part ^ self.nearest[check])

    def within_reach(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Anchors and fingerprints, a pair for every anchor that a fingerprint goes to."""
        part, check = self._part(prints)
        for value, changes in enumerate(self.changes):
            own = np.flatnonzero(check == value)
            yield self._key((part[own][:, None] ^ changes).ravel()), np.repeat(prints[own], len(changes))


def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Of a signed number, bitwise_count takes the absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def links_at_one_anchor(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is linked in a large group, one for each member that has any.

    A member found leaves the rest, so a dense cluster is soon used up and never compared pair by pair.
    """
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for one in reached.pop():
                near = linked(rest, one)
                if near.any():
                    yield np.full(int(near.sum()), one), rest[near]
                    reached.append(rest[near])
                    rest = rest[~near]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """a, b: links that connect all distinct fingerprints (column fingerprint) with MOST_BITS or fewer differing bits."""

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [Anchors(band, k) for k, band in enumerate(BANDS)]
        for batch in batches:
            column = batch.column("fingerprint").to_numpy()
            for at in range(0, len(column), 5000):
                for code in codes:
                    for anchor, own in code.within_reach(column[at:at + 5000]):
                        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own)], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [Anchors(band, k) for k, band in enumerate(BANDS)]
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        held = 0

        def links() -> Iterator[pa.RecordBatch]:
            anchor, own = (np.concatenate(x) for x in zip(*kept))
            starts = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
            sizes = np.diff(starts, append=len(anchor))
            found = []
            for start, size in zip(starts[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
                found.extend(links_at_one_anchor(own[start:start + size]))
            at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
            for step in range(1, SMALL_GROUP):
                at = at[at + step < len(anchor)]
                at = at[anchor[at] == anchor[at + step]]
                near = at[linked(own[at], own[at + step])]
                a, b, where = own[near], own[near + step], anchor[near]
                # Each link shows at many anchors; the ones nearest to an end are enough.
                home = np.zeros(len(near), bool)
                for code in codes:
                    home |= (where == code.home(a)) | (where == code.home(b))
                found.append((a[home], b[home]))
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (own[:0], own[:0])
            if len(a):
                a, b = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            anchor, own = batch.column("anchor").to_numpy(), batch.column("fingerprint").to_numpy()
            kept.append((anchor, own))
            held += len(anchor)
            # The last anchor's group may go on in the next batch.
            if held >= 200_000 and anchor[0] != anchor[-1]:
                cut = int(np.searchsorted(anchor, anchor[-1]))
                kept[-1] = (anchor[:cut], own[:cut])
                yield from links()
                kept, held = [(anchor[cut:], own[cut:])], len(anchor) - cut
        yield from links()

    # Each fingerprint turns into thousands of anchor rows, so even a small table is dealt out to all tasks.
    # By its hash, since Spark drops a repartition by the column that the table is grouped by already.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = prints.select("fingerprint").repartition(tasks, F.xxhash64("fingerprint")).mapInArrow(to_anchors, "anchor long, fingerprint long")
    return met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (long), component_id: the smallest doc_id reachable over links, itself included.

    Shingles of WORDS words of the text in lower case (A-Z), repeats counted. Equal
    fingerprints meet as one, so copies cost nothing more. Texts without
    words share the fingerprint zero and are linked like others. A null doc_id is
    never the smallest; repeated rows are returned each.
    """
    prints = staged(fingerprints(docs), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    placed = staged(distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "groups")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
