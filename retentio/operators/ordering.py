"""Global row positions without a single-partition window.

`row_number().over(Window.orderBy(...))` moves every row into one task. Here
the rows are range-partitioned and sorted by Spark's ordinary sort; each row
takes its position inside its partition, and a tiny table of partition
sizes (one row per partition) turns that into the global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str, kind: str = "int") -> DataFrame:
    """df plus `name`: the 1-based position of each row in the given total order.

    Tables of more than two billion rows need kind "bigint".
    """
    sorted_ = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["_n"]
    if not offsets:
        return sorted_.drop("_pid", "_mid").withColumn(name, F.lit(None).cast(kind))
    # One entry per partition: bounded by the partition count, not the rows.
    offset = F.element_at(F.create_map(*[x for k, v in offsets.items()
                                         for x in (F.lit(k), F.lit(v))]), F.col("_pid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (sorted_.withColumn(name, (offset + local + F.lit(1)).cast(kind))
            .drop("_pid", "_mid"))
