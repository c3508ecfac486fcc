"""Scores that follow whole snapshots, so that edited and deleted rows count too.

A stream of appended rows can't tell that a row was changed or taken out. Here
the sheets are delivered as complete snapshots, each in a folder of its own or
written anew in place, and a small file in the inbox announces each of them. The stream watches the
inbox, scores the newest snapshot announced and publishes the run. Older ones
are skipped, and one with a missing or empty sheet is put on record and changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.plans.scoring import ChurnRun
from retentio.session import scratch_dir
from retentio.sources import tables as src
from retentio.streaming.refresh import latest_run, new_run_id, publish_run, read_output

ANNOUNCEMENT = "announced_at timestamp, snapshot string"


def announce(spark: SparkSession, inbox: str, snapshot: str, at: _dt.datetime | None = None) -> None:
    """Tells the streams on inbox that the folder snapshot holds all sheets, complete."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame([(at, snapshot)], ANNOUNCEMENT).coalesce(1).write.mode("append").json(inbox)


def snapshot_stream(spark: SparkSession, inbox: str, out_root: str, checkpoint: str, available_now: bool = False,
                    every: str = "30 seconds", run_options: dict | None = None, keep: int | None = None) -> StreamingQuery:
    """Publishes a scoring run for each newest snapshot that inbox announces.

    Runs are dated by the announcement, so one that comes late or is replayed after a restart
    never hides a newer run. `<out_root>/_rejected` lists the snapshots that failed the load check. With `keep`, only that many of its runs stay published.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        newest = batch.orderBy(F.col("announced_at").desc(), F.col("snapshot").desc()).first()
        if newest is None:
            return
        root, fmt = newest["snapshot"], src.source_format(spark, newest["snapshot"])
        tables = src.complete_tables(spark, root, fmt)
        if tables is None:
            rejected = src.report_frame(spark, src.source_report(spark, root, fmt)).withColumns({"snapshot": F.lit(root), "announced_at": F.lit(newest["announced_at"])})
            rejected.write.mode("overwrite").parquet(f"{out_root}/_rejected/batch={batch_id:012d}")
            return
        run = ChurnRun(spark, tables, **(run_options or {}))
        publish_run(run, out_root, new_run_id(newest["announced_at"]), newest["announced_at"], keep)
        run.release()

    announced = spark.readStream.schema(ANNOUNCEMENT).json(inbox)
    writer = announced.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def follow_snapshots(spark: SparkSession, snapshots: list[str], out_root: str | None = None) -> DataFrame:
    """Announces the snapshots one after another, and returns the scores published after the last."""
    out_root = out_root or scratch_dir(spark, "snapshots")
    for snapshot in snapshots:
        announce(spark, f"{out_root}/inbox", snapshot)
        snapshot_stream(spark, f"{out_root}/inbox", out_root, f"{out_root}/_checkpoint", available_now=True).awaitTermination()
    return read_output(spark, out_root, "scores", latest_run(spark, out_root))
