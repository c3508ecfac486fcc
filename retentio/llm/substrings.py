"""Removal of long passages that occur more than once, byte for byte.

Every byte string of LENGTH bytes that starts anywhere else too is taken out.
Sorting all suffixes would show them side by side, but nearly all suffixes
are unique and can be told so cheaply:

1. Each window of LENGTH bytes has an anchor: its piece of ANCHOR bytes with
   the smallest hash. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a text has few anchors. Prefix hashes (a polynomial
   summed up from the start) give the hash of any stretch in one step.
2. Anchors that occur once are done: so are their windows.
3. Where the whole stretch around an anchor occurs again, all its windows do.
4. What remains are edges of repeated passages. Their windows are compared one
   by one, each sorted next to its equals by its hash; a second hash with another
   base confirms that equal hashes mean equal bytes. Around an anchor with a crowd of
   different edges, such as a notice on every page, Spark counts the hashes instead,
   so that no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.llm.texts import slices, staged, text_buffers
from retentio.session import bounded_broadcast

LENGTH = 200
ANCHOR = 48
BLOCK_BYTES = 4_000_000
# The most edges around one anchor that a task compares in memory, at about 10 KB each.
CROWD = 2_000
# Windows handled at a time, so that a very long text needs no more memory.
CHUNK = 200_000
# Odd numbers, so that each has an inverse among 64-bit numbers.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class Hasher:
    """Hashes of stretches of a text by differences of prefix sums."""

    def __init__(self, base: int):
        self.up, self.down = (np.full(CHUNK + LENGTH, b, np.uint64) for b in (base, pow(base, -1, 2 ** 64)))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)])])

    def of(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (prefixes[end] - prefixes[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of width values, the place of its first smallest one.

    Places of windows half as wide are compared, so memory stays near that of values.
    """
    place, reach = np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = place[:-step], place[step:]
        place, reach = np.where(values[left] <= values[right], left, right), reach + step
    return place


def anchored(data: np.ndarray, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """first and last window start around each anchor, the anchor's hash and the hash of the stretch."""
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        own = data[at:at + CHUNK + LENGTH - 1]
        sums = hasher.prefixes(own)
        start = np.arange(len(own) - ANCHOR + 1)
        pieces = hasher.of(sums, start, start + ANCHOR)
        place = smallest_in_window(pieces, LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        stretch = hasher.of(sums, first, last + LENGTH) * np.uint64(3) + ((place[first] - first) * 1000 + last - first).astype(np.uint64)
        yield at + first, at + last, pieces[place[first]].view(np.int64), stretch.view(np.int64)


def same_row(docs: DataFrame, other: DataFrame) -> Column:
    """Rows of the same doc_id (null included) and text; a doc_id may come twice with different texts."""
    return docs["doc_id"].eqNullSafe(other["doc_id"]) & (docs["version"] == other["version"])


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Batches sorted by anchor, put together to about least rows so that no anchor's rows are parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if sum(b.num_rows for b in held) + cut >= least and (cut or held and held[-1].column("anchor")[-1] != batch.column("anchor")[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def sizes(*keys: np.ndarray) -> np.ndarray:
    """For each row of sorted keys, how many rows have the same ones; negative but for the first of them."""
    new = np.flatnonzero(np.any([np.diff(k, prepend=~k[:1]) != 0 for k in keys], axis=0))
    count = np.diff(new, append=len(keys[0]))
    out = -np.repeat(count, count)
    out[new] = count
    return out


def anchors(docs: DataFrame) -> DataFrame:
    """doc_id, version, anchor, stretch, first, last, state: one row for each anchor of each text.

    Stretches that come twice in one block of documents are known to be repeated
    there and then. One of them stays under its anchor to tell others (state 1); the rest
    (state 2) are scattered, so a passage on every page doesn't gather its pages.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(BASES[0])
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            found, row = [], []
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                for part in anchored(data[a:b], hasher):
                    found.append(part)
                    row.append(np.full(len(part[0]), k))
            if found:
                first, last, anchor, stretch = map(np.concatenate, zip(*found))
                order = np.lexsort((stretch, anchor))
                first, last, anchor, stretch, own = (x[order] for x in (first, last, anchor, stretch, np.concatenate(row)))
                count = sizes(anchor, stretch)
                state = np.where(count == 1, 0, np.where(count > 1, 1, 2))
                anchor = np.where(state == 2, stretch ^ (own * 0x9E3779B97F4A7 + first * 0x5851F42D4C9), anchor)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).take(pa.array(own)) for c in ("doc_id", "version")), pa.array(anchor), pa.array(stretch),
                    pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(state, pa.int32())],
                    ["doc_id", "version", "anchor", "stretch", "first", "last", "state"])

    return docs.mapInArrow(blocks, f"doc_id {id_type(docs)}, version int, anchor long, stretch long, first long, last long, state int")


def sorted_out(found: DataFrame) -> DataFrame:
    """doc_id, version, anchor, first, last, edge of repeated stretches, and (edge true) of one stretch of each kind at anchors with several."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 100_000):
            state = table.column("state").to_numpy()
            scattered = table.filter(pa.array(state == 2))
            table = table.filter(pa.array(state != 2))
            anchor, stretch, state = (table.column(c).to_numpy() for c in ("anchor", "stretch", "state"))
            whole = edge = np.zeros(0, bool)
            if len(anchor):
                count = sizes(anchor, stretch)
                start = np.flatnonzero(count > 0)
                known = np.repeat(np.maximum.reduceat(state, start) > 0, count[start])
                whole = known | (np.abs(count) > 1)
                kinds = np.add.reduceat(count > 0, at := np.flatnonzero(sizes(anchor) > 0))
                edge = (count > 0) & np.repeat(kinds > 1, np.diff(at, append=len(anchor)))
            for rows, is_edge in ((scattered, False), (table.filter(pa.array(whole)), False), (table.filter(pa.array(edge)), True)):
                rows = rows.select(["doc_id", "version", "anchor", "first", "last"]).append_column("edge", pa.array(np.full(len(rows), is_edge)))
                yield from rows.to_batches()

    ordered = found.repartition("anchor").sortWithinPartitions("anchor", "stretch")
    return ordered.mapInArrow(blocks, f"doc_id {id_type(found)}, version int, anchor long, first long, last long, edge boolean")


def with_spans(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """doc_id, version, text, spans (anchor, first, last) of the documents that have edges."""
    wanted = edges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("spans"))
    return docs.join(bounded_broadcast(wanted), same_row(docs, wanted)).select(docs["doc_id"], docs["version"], "text", "spans")


def compared(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """doc_id, version, first, last of the windows that stretches around one anchor share.

    edges: doc_id, version, anchor, first, last.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            anchor, first, last = (spans.flatten().field(c) for c in ("anchor", "first", "last"))
            parts = [data[a:b].tobytes() for a, b in zip(offsets[row] + first.to_numpy(), offsets[row] + last.to_numpy() + LENGTH)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "version")), anchor, first, pa.array(parts, pa.binary())],
                                             ["doc_id", "version", "anchor", "first", "bytes"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [Hasher(base) for base in BASES]
        for table in groups(batches, CROWD):
            parts = table.column("bytes").to_pylist()
            count = np.array([len(p) - LENGTH + 1 for p in parts])
            row = np.repeat(np.arange(len(parts)), count)
            start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            hashes = []
            for h in hashers:
                own = [np.arange(n) for n in count]
                hashes.append(np.concatenate([h.of(h.prefixes(np.frombuffer(p, np.uint8)), k, k + LENGTH) for p, k in zip(parts, own)]).view(np.int64))
            order = np.lexsort((*hashes, table.column("anchor").to_numpy()[row]))
            again = np.zeros(len(row), bool)
            again[order] = np.abs(sizes(table.column("anchor").to_numpy()[row][order], *(h[order] for h in hashes))) > 1
            # Neighbouring windows become one range.
            at = np.flatnonzero(again)
            new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
            begin, end = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
            rows = table.select(["doc_id", "version", "first"]).take(pa.array(row[begin]))
            offset = rows.column("first").to_numpy()
            rows = rows.select(["doc_id", "version"]).append_column("first", pa.array(offset + start[begin])).append_column("last", pa.array(offset + start[end]))
            yield from rows.to_batches()

    stretches = with_spans(docs, edges).mapInArrow(cut, f"doc_id {id_type(docs)}, version int, anchor long, first long, bytes binary")
    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(blocks, f"doc_id {id_type(docs)}, version int, first long, last long")


def counted(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """The same as compared, with a row for each window: equal ones are counted by their hashes, wherever they are."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [Hasher(base) for base in BASES]
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            anchor, first, last = (spans.flatten().field(c).to_numpy() for c in ("anchor", "first", "last"))
            # An anchor has at most LENGTH windows around it.
            for at in range(0, len(row), CHUNK // LENGTH + 1):
                part = range(at, min(at + CHUNK // LENGTH + 1, len(row)))
                starts = [np.arange(last[k] - first[k] + 1) for k in part]
                pieces = [data[offsets[row[k]] + first[k]:offsets[row[k]] + last[k] + LENGTH] for k in part]
                one, two = (np.concatenate([h.of(h.prefixes(p), s, s + LENGTH) for p, s in zip(pieces, starts)]).view(np.int64) for h in hashers)
                span = np.repeat(np.array(part), [len(s) for s in starts])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).take(pa.array(row[span])) for c in ("doc_id", "version")), pa.array(anchor[span]),
                    pa.array(first[span] + np.concatenate(starts)), pa.array(one), pa.array(two)],
                    ["doc_id", "version", "anchor", "start", "one", "two"])

    each = with_spans(docs, edges).mapInArrow(windows, f"doc_id {id_type(docs)}, version int, anchor long, start long, one long, two long")
    window = ["anchor", "one", "two"]
    again = staged(each.groupBy(*window).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*window), "repeated-windows")
    return each.join(bounded_broadcast(again), window, "left_semi").select("doc_id", "version", F.col("start").alias("first"), F.col("start").alias("last"))


def repeated(docs: DataFrame) -> DataFrame:
    """doc_id, version, first, last: ranges of window starts whose LENGTH bytes start anywhere else too."""
    found = staged(sorted_out(anchors(docs)), "stretches")
    whole, edges = found.where("not edge").select("doc_id", "version", "first", "last"), found.where("edge")
    crowded = staged(edges.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        return whole.union(compared(docs, edges))
    crowded = bounded_broadcast(crowded)
    few, many = (edges.join(crowded, "anchor", kind) for kind in ("left_anti", "left_semi"))
    return whole.union(compared(docs, few)).union(counted(docs, many))


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """gone, widened to all bytes of every UTF-8 character that loses one."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, leads), np.diff(leads, append=len(data))) if len(data) else gone


def without_repeats(docs: DataFrame, carry: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """doc_id, n_bytes, spans (start and end of the removed runs), rest (the bytes that stay), and the columns to carry.

    Texts are taken as UTF-8, and strings never reach from one document into
    another. All is judged on the texts as given, so of two copies none
    stays, and neither does a repeated row. Null and empty texts have nothing to remove.
    If whole is set, a character cut in two goes as a whole, so rest is valid UTF-8.
    """
    others = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    docs = others.withColumn("version", F.hash("text"))
    ranges = repeated(docs.select("doc_id", "text", "version")).groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            lists, spans, rest = batch.column("ranges"), [], []
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                own, change = data[a:b], np.zeros(b - a + 1, np.int32)
                if lists[k].is_valid:
                    found = lists[k].values
                    np.add.at(change, found.field("first").to_numpy(), 1)
                    np.add.at(change, found.field("last").to_numpy() + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                gone = whole_characters(own, gone) if whole else gone
                edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
                spans.append([{"start": x, "end": y} for x, y in edge])
                rest.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("carried"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(rest, pa.binary())],
                                             ["doc_id", "carried", "n_bytes", "spans", "rest"])

    joined = docs.join(ranges, same_row(docs, ranges), "left").select(docs["doc_id"], "carried", "text", "ranges")
    # Carried columns may have names that a schema string can't hold.
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in ("doc_id", "carried")), T.StructField("n_bytes", T.LongType()),
                           *T.StructType.fromDDL("spans array<struct<start:long,end:long>>, rest binary")])
    made = joined.mapInArrow(blocks, schema)
    return made.select("doc_id", "n_bytes", "spans", "rest", *(f"carried.{c}" for c in carry))
