"""A manifest that proves what a data set held: one hash over all rows, and a short proof for each.

The rows of a source are the leaves of a tree, in which every FANOUT nodes next to
each other have their common hash as parent; the sources' roots are the leaves of
one more tree. Changing any row changes the root, and a row is proved by the
siblings on its way up.

A tree is stored as van Emde Boas laid it out: cut at half its height into one
upper subtree and many lower ones, each stored in one piece and cut again in the
same way. Spark's groups follow the first cut: all lower subtrees are built side by side, their
roots are the leaves of the upper one. A subtree holds about as many nodes as the square root
of the tree, so no task has to hold a source. Inside a subtree,
arithmetic gives each node's place, and siblings always lie next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import staged
from retentio.operators.ordering import global_rank
from retentio.session import bounded_broadcast

#: Nodes under one parent, as a power of two.
FANOUT_BITS = 4
FANOUT = 2 ** FANOUT_BITS
#: Characters of a node: a hash in hexadecimal.
NODE = 64
#: Rows returned at a time, as a proof is longer than most rows.
PROOFS = 2_000
PATH = "array<struct<left:string,right:string>>"


def digest(*values: Column | str) -> Column:
    """The hash of a row: each value as its size in bytes, a colon and its text, null as a dash, so that different rows never look the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def lower_half(height: int) -> int:
    return (height + 1) // 2


def size(height: int) -> int:
    """Nodes of a subtree of that height, its root left out: that is a leaf of the subtree above."""
    return (FANOUT ** (height + 1) - FANOUT) // (FANOUT - 1)


def family_place(height: int, level: int, family: np.ndarray) -> np.ndarray:
    """Where FANOUT siblings start in a subtree of that height, given their level (0: leaves) and number on it."""
    if height == 1:
        return family * 0
    low = lower_half(height)
    if level >= low:
        return family_place(height - low, level - low, family)
    in_each = FANOUT ** (low - level - 1)
    return size(height - low) + family // in_each * size(low) + family_place(low, level, family % in_each)


def laid_out(leaves: list[str], height: int) -> tuple[bytes, str]:
    """A subtree in its layout, and its root. Absent nodes are zero bytes."""
    nodes, store = np.array(leaves, f"S{NODE}"), np.zeros(size(height), f"S{NODE}")
    for level in range(height):
        families = np.zeros((-(-len(nodes) // FANOUT), FANOUT), nodes.dtype)
        families.ravel()[:len(nodes)] = nodes
        place = family_place(height, level, np.arange(len(families)))
        store[place[:, None] + np.arange(FANOUT)] = families
        nodes = np.array([sha256(f.tobytes().rstrip(b"\0")).hexdigest() for f in families], nodes.dtype)
    return store.tobytes(), nodes[0].decode()


def siblings(store: bytes, height: int, leaf: np.ndarray) -> list[list[dict]]:
    """For each leaf of a stored subtree its siblings on every level, those to its left and to its right."""
    steps = []
    for level in range(height):
        node = leaf // FANOUT ** level
        start = family_place(height, level, node // FANOUT) * NODE
        own = start + node % FANOUT * NODE
        steps.append([{"left": store[a:b].decode(), "right": store[b + NODE:a + FANOUT * NODE].rstrip(b"\0").decode()} for a, b in zip(start.tolist(), own.tolist())])
    return [list(s) for s in zip(*steps)] if steps else [[] for _ in leaf]


class Manifest(NamedTuple):
    """The stored trees, from the rows' lower subtrees up to the one with the root."""

    #: One table for each cut: tree, block (number among its equals), levels, members (place, node, carried), store and root of each subtree.
    layers: list[DataFrame]
    root: str | None


def subtrees(nodes: DataFrame, levels: Column) -> DataFrame:
    """Subtrees of that many levels over nodes (tree, place, height of the tree above, node, carried)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            for k, height in enumerate(batch.column("levels").to_pylist()):
                store, root = laid_out(members[k].values.field("node").to_pylist(), height)
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, pa.array([store], pa.binary()), pa.array([root])], [*batch.schema.names, "store", "root"])

    bits = levels.cast("int") * FANOUT_BITS
    block = F.call_function("shiftright", F.col("place"), bits)
    members = F.struct((F.col("place") - F.call_function("shiftleft", block, bits)).alias("place"), "node", "carried")
    grouped = nodes.groupBy("tree", levels.cast("int").alias("levels"), (F.col("height") - levels).cast("int").alias("height"), block.alias("block")).agg(
        F.array_sort(F.collect_list(members), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("members"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema)
    return staged(grouped.mapInArrow(build, f"{schema}, store binary, root string"), "subtrees")


def roots(layer: DataFrame) -> DataFrame:
    """The roots of subtrees as nodes of the tree above them."""
    return layer.select("tree", F.col("block").alias("place"), "height", F.col("root").alias("node"), F.lit(None).cast("int").alias("carried"))


def tree_height(leaves: Column) -> Column:
    """Levels until one node is left: the hexadecimal digits of the last leaf's number."""
    return F.when(leaves > 1, F.length(F.hex(leaves - 1))).otherwise(0)


def manifest(leaves: DataFrame, carry: tuple[str, ...] = ()) -> Manifest:
    """Builds the trees over leaves (source, doc_id, leaf), each source's ordered by doc_id and then leaf.

    Null is a source of its own and comes first, as a null doc_id does in its source. Repeated rows are a
    leaf each. Without leaves there is no root.
    """
    leaves = staged(leaves.select("source", "doc_id", "leaf", F.struct("doc_id", *carry).alias("carried")), "leaves")
    placed = global_rank(leaves, [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")], "rank", "bigint")
    sources = global_rank(placed.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")), [F.col("source").asc_nulls_first()], "tree", "bigint")
    known = bounded_broadcast(sources.withColumnRenamed("source", "name"))
    nodes = placed.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), tree_height(F.col("n")).alias("height"), F.col("leaf").alias("node"), "carried")
    half, rest = F.floor((F.col("height") + 1) / 2), F.col("height")
    layers = [subtrees(nodes, half)]
    layers.append(subtrees(roots(layers[-1]), rest))
    count = F.lit(sources.count())
    subroots = roots(layers[-1]).select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), tree_height(count).alias("height"), "node", "carried")
    layers.append(subtrees(subroots, half))
    layers.append(subtrees(roots(layers[-1]), rest))
    top = layers[-1].first()
    return Manifest(layers, top["root"] if top else None)


def with_paths(layer: DataFrame, above: DataFrame) -> DataFrame:
    """tree, place, node, carried, subroot and path of all members of subtrees, given the path and subroot of each subtree's root."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tree, block, levels, store, subroot, path = (batch.column(c)[k].as_py() for c in ("tree", "block", "levels", "store", "subroot", "path"))
                members = pa.StructArray.from_arrays(batch.column("members")[k].values.flatten(), ["place", "node", "carried"])
                for at in range(0, len(members), PROOFS):
                    own = members.slice(at, PROOFS)
                    place = own.field("place").to_numpy()
                    paths = [steps + path for steps in siblings(store, levels, place)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([tree] * len(own), pa.int64()), pa.array(place + (block << FANOUT_BITS * levels)), own.field("node"), own.field("carried"),
                        pa.array([subroot] * len(own), pa.string()), pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                        ["tree", "place", "node", "carried", "subroot", "path"])

    carried = layer.schema["members"].dataType.elementType["carried"].dataType.simpleString()
    return layer.select("tree", "block", "levels", "members", "store").join(above, ["tree", "block"]).mapInArrow(
        walk, f"tree long, place long, node string, carried {carried}, subroot string, path {PATH}")


def proofs(made: Manifest) -> DataFrame:
    """doc_id, leaf, subroot, path of every row, and the columns carried. A path lists the siblings from the leaf to the root, left and right of the way."""
    lower, upper, lower_sources, upper_sources = made.layers
    at_top = F.lit(0).cast("long").alias("block")
    above = upper_sources.select("tree", at_top, F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    for layer in (upper_sources, lower_sources):
        found = with_paths(layer, above)
        above = found.select("tree", F.col("place").alias("block"), "subroot", "path")
    above = found.select((F.col("place") + 1).alias("tree"), at_top, F.col("node").alias("subroot"), "path")
    above = with_paths(upper, above).select("tree", F.col("place").alias("block"), "subroot", "path")
    return with_paths(lower, above).select("carried.*", F.col("node").alias("leaf"), "subroot", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; the true one only if the leaf is."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
