"""Tables kept as a base and the changes since.

Each micro-batch writes the rows it changed under `<log>/batch=<id>/`, and
overwrites only its own folder, so a replayed batch adds nothing. From time to time
all changes so far are merged into a new base under `<log>/_merged/`; a
marker under `<log>/_merges/` follows once it is complete. Readers take
the newest marked base and the batches after it, so what they read grows
with the table and not with its history. Merged batches are never read again and
may be removed by whoever looks after the storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches after which a log is merged.
MERGE_EVERY = 20
# Error conditions of a folder that has not been written to; any other failure is one.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_YET:
            raise
        return None


def merged_to(spark: SparkSession, log: str) -> int | None:
    """The last batch that the newest complete base holds."""
    marks = read_if_any(spark, f"{log}/_merges")
    return marks.agg(F.max("batch")).first()[0] if marks is not None else None


def changes(spark: SparkSession, log: str) -> DataFrame | None:
    """The rows of the newest base and of the batches after it, each with its batch."""
    recent, base = read_if_any(spark, log), merged_to(spark, log)
    if base is None or recent is None:
        return recent
    return spark.read.parquet(f"{log}/_merged/{base}").unionByName(recent.where(F.col("batch") > base))


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch; all rows without keys."""
    if not keys:
        return rows
    values = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """The table as of the last batch."""
    return latest(changes(spark, log), keys).drop("batch")


def merge(spark: SparkSession, log: str, keys: list[str], before: int, folders_by: str | None = None) -> None:
    """Writes a new base of all batches before the given one, unless there is one already."""
    rows, done = changes(spark, log), merged_to(spark, log)
    if rows is None or (done is not None and done >= before - 1):
        return
    latest(rows.where(F.col("batch") < before), keys).write.mode("overwrite").parquet(f"{log}/_merged/{before - 1}", partitionBy=folders_by)
    spark.createDataFrame([(before - 1,)], "batch int").write.mode("append").parquet(f"{log}/_merges")


def write_changes(df: DataFrame, log: str, batch_id: int, keys: list[str], folders_by: str | None = None) -> None:
    """Stores one batch's changed rows; a replay of the batch overwrites them.

    With folders_by, the rows of each value of that column lie apart, so that readers of one value skip the others.

    Every MERGE_EVERY batches, those before this one are merged first. They are
    complete by then, so a replay never changes what a base holds.
    """
    if batch_id and batch_id % MERGE_EVERY == 0:
        merge(df.sparkSession, log, keys, batch_id, folders_by)
    df.write.mode("overwrite").parquet(f"{log}/batch={batch_id:012d}", partitionBy=folders_by)
