"""Session helpers: materialising intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_dir(spark) -> str | None:
    """The reliable checkpoint folder the cluster names, if any.

    Taken from the Spark context, or from the session's spark.checkpoint.dir
    setting when the context has not picked it up yet.
    """
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Computes df once and cuts its lineage.

    With a checkpoint folder configured (shared storage on a cluster), the
    rows are written there, so a lost executor never forces a recompute of
    the whole upstream plan. Without one, the rows are persisted in memory and
    on local disk.
    """
    if checkpoint_dir(df.sparkSession):
        # Persisting first lets the checkpoint write read the computed rows
        # instead of running the last stage a second time.
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = held.checkpoint(eager=True)
        held.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks df for broadcast only after checking it holds at most max_rows rows.

    The check reads at most max_rows + 1 rows; a larger table is left to a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scratch_dir(spark, purpose: str) -> str:
    """A new folder for job outputs that have no caller-given location.

    It lives under the cluster's shared checkpoint folder. Only a local-mode
    session without one falls back to a fresh folder on this machine.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"{purpose}-")
    raise ValueError("no output folder given and spark.checkpoint.dir is not set")
