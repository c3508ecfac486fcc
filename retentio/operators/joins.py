"""Left joins that spread rows with a null key over all tasks.

A null key never matches, yet a shuffle join would hash every such row to the
same task. Here each of them is dealt out by its content instead, in the same join, so a
key column that is null for a large share of rows costs neither an
oversized task nor a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, rights: DataFrame | list[DataFrame], key: str) -> DataFrame:
    """left ⟕ each of rights on `key` (a column of every frame); null keys match nothing."""
    scattered = F.coalesce(F.col(key), F.xxhash64(*left.columns).cast(left.schema[key].dataType))
    joined = left.withColumn("_dealt_by", scattered)
    for right in [rights] if isinstance(rights, DataFrame) else rights:
        right = right.withColumnRenamed(key, "_looked_up")
        # The hash of a row may be somebody's key.
        match = (F.col("_dealt_by") == F.col("_looked_up")) & F.col(key).isNotNull()
        joined = joined.join(right, match, "left").drop("_looked_up")
    return joined.drop("_dealt_by")
