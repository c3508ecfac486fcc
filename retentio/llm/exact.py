"""Exact copies, A-Z in either case, found without moving the texts that are unique.

Most texts occur once, and grouping all rows by text would send every one of
them over the network. Two passes over their hashes spare that:

1. Each hash stands for BITS bits of a Bloom filter. Spark counts how many rows
   stand for each bit and keeps the bits that several do.
2. A row with any other bit has no copy and passes straight through. Only
   the rest, the copies and few others, are grouped by their whole hash.

A filter serves ROWS rows and takes up BUCKETS bitmaps of 4 KB. Larger tables are dealt out to
several filters by hash, so the filter that goes to every task never grows.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import staged
from retentio.session import scratch_dir

ROWS = 2 ** 24
BUCKETS = 2 ** 13
# Bits of one bitmap, as Spark's bitmap functions have it.
BITMAP = 2 ** 15
BITS = 2


def folded(text: Column) -> Column:
    """The text with A-Z in lower case, other letters as they are; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, bit % 8).bitwiseAND(1) == 1


def shared_bits(rows: DataFrame) -> DataFrame:
    """part, bucket, shared: a bitmap of the bits that more than one row stands for."""
    counted = rows.select("part", "bucket", F.explode("bits").alias("bit")).groupBy("part", "bucket", "bit").agg(F.count(F.lit(1)).alias("n"))
    return counted.where("n > 1").groupBy("part", "bucket").agg(F.bitmap_construct_agg("bit").alias("shared"))


def tested(rows: DataFrame, parts: int) -> DataFrame:
    """The rows (hashed, part from 0 to parts - 1) with maybe: whether they may have copies."""
    shared = staged(shared_bits(rows), "shared-bits")
    hit = reduce(Column.__and__, (is_set(F.col("shared"), F.col("bits")[k].cast("int")) for k in range(BITS)))

    def one_filter(part: int) -> DataFrame:
        bitmaps = F.broadcast(shared.where(F.col("part") == part).drop("part"))
        return rows.where(F.col("part") == part).join(bitmaps, "bucket", "left").withColumn("maybe", F.coalesce(hit, F.lit(False)))

    return reduce(DataFrame.union, (one_filter(part) for part in range(parts))).select("doc_id", "digest", "row", "carried", "maybe")


def copies(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, keep_id, group_size, kept, digest (SHA-256 of the text with A-Z in lower case), and the columns to carry.

    One row for every row of docs. Of equal texts the one with the largest doc_id
    stays, and any other has a larger one than null; of rows that share that doc_id too, one stays.
    Null texts count as empty, and empty texts as equal.
    """
    parts = docs.count() // ROWS + 1
    hashed = docs.select("doc_id", F.unhex(F.sha2(folded(F.col("text")), 256)).alias("digest"), F.monotonically_increasing_id().alias("row"),
                         F.struct(F.lit(0).alias("_"), *carry).alias("carried")).withColumn("hash", F.xxhash64("digest"))
    # The parts of a hash overlap nowhere: 13 bits for the bucket, 15 for each bit in it, the top ones for the filter.
    place = [F.shiftrightunsigned("hash", 13 + 15 * k).bitwiseAND(BITMAP - 1) for k in range(BITS)]
    hashed = hashed.select("doc_id", "digest", "row", "carried", F.col("hash").bitwiseAND(BUCKETS - 1).alias("bucket"), F.array(*place).alias("bits"),
                           (F.shiftrightunsigned("hash", 13 + 15 * BITS) % parts).cast("int").alias("part"))
    path = scratch_dir(docs.sparkSession, "text-hashes")
    hashed.write.partitionBy("part").parquet(f"{path}/rows")
    rows = tested(docs.sparkSession.read.schema(hashed.schema).parquet(f"{path}/rows"), parts)
    maybe = rows.where("maybe").drop("maybe")
    groups = maybe.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written first, so that the join below may split the copies of a common text over many tasks.
    groups = staged(groups, "copies")
    grouped = maybe.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"), "digest", "carried")
    alone = rows.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest", "carried")
    return alone.union(grouped).select("doc_id", "keep_id", "group_size", "kept", "digest", *(F.col("carried")[c].alias(c) for c in carry))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs that stay, as they came."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    # Under other names, so that columns called like those of copies() don't clash.
    renamed = docs.select("doc_id", "text", F.struct(*(F.col(c).alias(f"c{k}") for k, c in enumerate(others))).alias("row_as_it_came"))
    stays = copies(renamed, ("row_as_it_came",)).where("kept")
    return stays.select("doc_id", *(F.col(f"row_as_it_came.c{k}").alias(c) for k, c in enumerate(others))).select(*docs.columns)
