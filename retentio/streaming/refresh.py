"""Publishing scoring runs: on demand (batch) and continuously (streaming).

Outputs of a run (scored table, alerts, metrics, digest, features, answers
with unusable scores, and the model itself) are written under
`<out>/<output>/run=<run id>/`, and only after all of them are complete a
marker row is written under `<out>/_runs/`. Readers take the newest marked
run, so they see either the previous run or the new one, never a mix, and a
run that fails validation writes nothing.

The streaming refresh reads the five sheets as streams of appended rows.
Medians, scaling, weights and cutoffs are table-wide, so every micro-batch
appends its rows to the received tables and recomputes the scores over all
rows received so far; outputs are keyed by batch id, so a replayed batch
overwrites its own output.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio import config
from retentio.operators import audits, evaluation, reports
from retentio.plans.saved_model import MODEL_TABLES, model_tables
from retentio.plans.scoring import ChurnRun, forget_runs, run_for
from retentio.session import scratch_dir
from retentio.sources import tables as src
from retentio.streaming.changelog import changes, read_if_any, write_changes

OUTPUTS = ("scores", "alerts", "metrics", "digest", "features", "quarantine", *MODEL_TABLES)
SHEETS = tuple(src.TABLE_NAMES)


def new_run_id(ts: _dt.datetime | None = None) -> str:
    ts = ts or _dt.datetime.now(_dt.timezone.utc)
    return ts.strftime("%Y%m%dT%H%M%S%f")


# Runs that this session has published under each folder, with their times.
_PUBLISHED: dict[str, dict[str, _dt.datetime]] = {}


def retire_runs(spark: SparkSession, out_root: str, keep: int) -> None:
    """Removes the outputs of all but the newest `keep` runs that this session has published.

    What other sessions published is left alone, and so are the markers, which stay as a
    record. Whoever reads a run can finish as long as fewer than `keep` newer ones come out meanwhile.
    """
    made = _PUBLISHED.get(out_root, {})
    for run_id in sorted(made, key=lambda r: (made[r], r))[:-keep]:
        for name in OUTPUTS:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_root}/{name}/run={run_id}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del made[run_id]


def publish_run(run: ChurnRun, out_root: str, run_id: str, run_ts: _dt.datetime, keep: int | None = None) -> None:
    """Writes the run's outputs, then its completion marker; of the runs of this session, the newest `keep` stay."""
    spark = run.spark
    frames = {
        "scores": run.churn_scores(),
        "alerts": run.alerts,
        "metrics": evaluation.metrics_frame(spark, run.metrics),
        "digest": reports.alert_digest(run.scored, run.metrics, run_ts),
        "features": run.features.select(*config.FEATURE_TABLE_COLUMNS),
        "quarantine": audits.response_score_quarantine(run.tables.respuestas),
        **model_tables(run),
    }
    for name in OUTPUTS:
        frames[name].write.mode("overwrite").parquet(f"{out_root}/{name}/run={run_id}")
    marker = spark.createDataFrame([(run_id, run_ts)], "run_id string, run_ts timestamp")
    marker.write.mode("overwrite").parquet(f"{out_root}/_runs/run={run_id}")
    _PUBLISHED.setdefault(out_root, {})[run_id] = run_ts
    if keep:
        retire_runs(spark, out_root, keep)


def latest_run(spark: SparkSession, out_root: str) -> str | None:
    """The newest run whose outputs are complete, or None."""
    runs = read_if_any(spark, f"{out_root}/_runs")
    return runs.agg(F.max_by("run_id", "run_ts")).first()[0] if runs is not None else None


def read_output(spark: SparkSession, out_root: str, name: str, run_id: str | None = None) -> DataFrame:
    """One output of the newest complete run (or of the given run)."""
    run_id = run_id or latest_run(spark, out_root)
    if run_id is None:
        raise FileNotFoundError(f"no complete run under {out_root}")
    return spark.read.parquet(f"{out_root}/{name}/run={run_id}")


def refresh_now(spark: SparkSession, source_root: str, out_root: str, fmt: str | None = None,
                run_ts: _dt.datetime | None = None, keep: int | None = None) -> DataFrame:
    """Validates, rebuilds, retrains, scores and publishes one run; returns its scores.

    The sheets are read afresh, and the new run replaces all that the session
    has cached for this folder, so later jobs see the refreshed snapshot. Raises
    SourceCheckError (writing nothing) when a sheet is missing or empty.
    """
    forget_runs(spark, source_root, fmt)
    run = run_for(spark, source_root, fmt)
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    run_id = new_run_id(ts)
    publish_run(run, out_root, run_id, ts, keep)
    return read_output(spark, out_root, "scores", run_id)


def churn_refresh_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Runs the whole scoring job once and returns the published scores."""
    return refresh_now(spark, root, out_root or scratch_dir(spark, "refresh"))


# ---------------------------------------------------------------- streaming

def table_stream(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A sheet read as a stream of appended files, with its declared schema.

    A sheet stored as a folder is watched as such; one stored as a single file
    is watched through its parent folder, filtered to that file name.
    """
    schema = src.sheet_schema(spark, root, table, fmt)
    name, _ = src.find_table(spark, root, table, fmt)
    path, reader = src.table_path(root, name, fmt), spark.readStream.format(fmt).schema(schema)
    files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.{fmt}"):
        return reader.option("pathGlobFilter", f"{name}.{fmt}").load(root)
    return reader.load(path)


def sheets_stream(spark: SparkSession, root: str, sheets: tuple[str, ...] = SHEETS, fmt: str = "parquet") -> DataFrame:
    """The named sheets as one stream: each row tagged with its sheet, columns
    of the other sheets null."""
    parts = [table_stream(spark, root, table, fmt).withColumn("_sheet", F.lit(table)) for table in sheets]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def received_path(out_root: str) -> str:
    return f"{out_root}/received_rows"


def store_batch(batch: DataFrame, out_root: str, batch_id: int) -> None:
    """Adds the rows of one micro-batch to the log, each sheet's in folders of its own."""
    write_changes(batch, received_path(out_root), batch_id, [], "_sheet")


def received_rows(spark: SparkSession, out_root: str, table: str) -> DataFrame | None:
    """All rows received so far of a sheet, each with its batch, or None."""
    log = changes(spark, received_path(out_root))
    # Streams begun when every sheet had a log of its own go on with those rows too.
    earlier = changes(spark, f"{out_root}/received/{table}")
    if log is None or earlier is None:
        return earlier if log is None else log.where(F.col("_sheet") == table)
    earlier = earlier.where(F.col("batch") < log.agg(F.min("batch")).first()[0])
    return log.where(F.col("_sheet") == table).select(*earlier.columns).unionByName(earlier)


def received_tables(spark: SparkSession, out_root: str, columns: dict[str, list[str]]) -> dict[str, DataFrame | None]:
    """All rows received so far of each sheet, None for a sheet without any."""
    found = {table: received_rows(spark, out_root, table) for table in columns}
    return {table: rows.select(*columns[table]) if rows is not None and not rows.isEmpty() else None for table, rows in found.items()}


def refresh_stream(spark: SparkSession, source_root: str, out_root: str, checkpoint: str,
                   fmt: str = "parquet", available_now: bool = False,
                   every: str = "30 seconds", run_options: dict | None = None, keep: int | None = None) -> StreamingQuery:
    """Starts the continuous refresh; returns the running query.

    `run_options` are passed to each batch's ChurnRun (solver, schedule). With `keep`, only
    that many of its runs stay published.
    """
    columns = {t: src.sheet_schema(spark, source_root, t, fmt).names for t in SHEETS}

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, out_root, batch_id)
        received = received_tables(spark, out_root, columns)
        if any(df is None for df in received.values()):
            return
        tables = src.tables_from_frames(received["Clientes"], received["Interacciones"],
                                        received["Encuestas"], received["Preguntas"], received["Respuestas"])
        run = ChurnRun(spark, tables, **(run_options or {}))
        ts = _dt.datetime.now(_dt.timezone.utc)
        publish_run(run, out_root, f"batch-{batch_id:012d}", ts, keep)
        run.release()

    writer = (sheets_stream(spark, source_root, fmt=fmt).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def churn_refresh_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Processes everything available as a stream and returns the last published scores."""
    out_root = out_root or scratch_dir(spark, "refresh-stream")
    query = refresh_stream(spark, root, out_root, f"{out_root}/_checkpoint", available_now=True)
    query.awaitTermination()
    return read_output(spark, out_root, "scores")
