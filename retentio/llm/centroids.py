"""k-means in whole numbers, with a distance matrix that is kept up to date.

All arithmetic is exact, so the clusters don't depend on how Spark deals out
the rows. Each vector keeps its products with all centroids. After a round only some
components of a centroid have changed, and only these are multiplied again
and added to the products; the nearest centroid then follows from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import staged

CLUSTERS = 8
ROUNDS = 10
WIDTH = 64
SCALE = 1024
# Whole numbers up to here have squared distances that a long can hold.
LARGEST = 2 ** 27
# Rounds after which the vectors are written, so that a lost executor never replays more of them.
ROUNDS_KEPT = 10


class Clustering(NamedTuple):
    #: vec_id, cluster, distance (squared).
    assigned: DataFrame
    centroids: list[list[int]]


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, x: the vectors of WIDTH numbers, each rounded down to a whole number of 1 / SCALE."""
    usable = F.forall("embedding", lambda e: F.abs(e.cast("double") * SCALE) <= LARGEST)
    return vectors.where((F.size("embedding") == WIDTH) & usable).select(
        "vec_id", F.transform("embedding", lambda e: F.floor(e.cast("double") * SCALE).cast("int")).alias("x"))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; those without id come last."""
    mixed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.x for r in rows.orderBy(mixed.asc_nulls_last(), "x").limit(clusters).collect()]


def moved(rows: DataFrame, before: list[list[int]], now: list[list[int]]) -> DataFrame:
    """rows (vec_id, x, products) with products, cluster and distance brought in line with the present centroids."""
    change, squares = np.array(now) - np.array(before), (np.array(now) ** 2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, WIDTH).astype(np.int64)
            products = batch.column("products").flatten().to_numpy().reshape(-1, len(change)).copy()
            for k, step in enumerate(change):
                other = np.flatnonzero(step)
                products[:, k] += x[:, other] @ step[other]
            # The vector's own square is the same for all centroids.
            apart = squares - 2 * products
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(len(x)), nearest] + (x ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(change), pa.int32()), pa.array(products.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), lists, pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["vec_id", "x", "products", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x", "products").mapInArrow(update, f"vec_id {kind}, x array<int>, products array<long>, cluster int, distance long")


def means(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each cluster's exact mean, rounded down; a cluster without vectors keeps its centroid."""
    sums = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.get("x", F.lit(k))) for k in range(WIDTH))).alias("x")).collect()
    return [next(([total // r.n for total in r.x] for r in sums if r.cluster == k), old) for k, old in enumerate(centroids)]


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> Clustering:
    """Assigns every usable vector (vec_id, embedding) to the nearest of the centroids after that many rounds.

    Left out are null vectors, those of another length than WIDTH, with a null or non-finite number, or with one
    so large (beyond LARGEST / SCALE) that its distances don't fit in a long. Of equally near centroids the first counts. Repeated
    rows count each; with fewer vectors than clusters, there are as many clusters as vectors.
    """
    rows = staged(whole_numbers(vectors), "vectors")
    centroids = first_centroids(rows, clusters, seed)
    if not centroids:
        return Clustering(rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), [])
    before = [[0] * WIDTH for _ in centroids]
    rows, held = rows.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids))), None
    for number in range(1, rounds + 1):
        rows = moved(rows, before, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        before, centroids = centroids, means(rows, centroids)
        if held:
            held.unpersist()
        held = rows
        if number % ROUNDS_KEPT == 0 and number < rounds:
            rows = staged(rows, "vectors")
    found = staged(moved(rows, before, centroids).select("vec_id", "cluster", "distance"), "clusters")
    if held:
        held.unpersist()
    return Clustering(found, centroids)
