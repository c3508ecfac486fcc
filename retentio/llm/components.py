"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node of links (a, b).

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node it knows, until nothing moves; the links are then one star
    per component. A hub is one row of minima joined to its links, which adaptive
    execution may split, so no group is gathered anywhere. Links of a node to
    itself and links with a null end say nothing and are left out.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where((F.col("a") != F.col("b")))
    edges, before = staged(ordered.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(smaller.union(smallest).distinct(), "links")
