"""The snapshot stream against batch runs over the same snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from retentio.plans.scoring import ChurnRun
from retentio.sources import tables as src
from retentio.streaming import refresh, snapshots

SHEETS = ("clientes", "interacciones", "encuestas", "preguntas", "respuestas")
OPTIONS = {"steps": {1: 5, 2: 6, 3: 5}}


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def deliver(spark, root, folder, change=lambda name, sheet: sheet):
    for name in SHEETS:
        sheet = change(name, spark.read.parquet(f"{root}/{name}.parquet"))
        if sheet is not None:
            sheet.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_edits_deletions_bad_and_late_snapshots(spark, sf0001, tmp_dir):
    def edited(name, sheet):
        if name == "clientes":
            return sheet.withColumn("Estado_Cliente", F.when(F.col("row_seq") < 60, "Inactivo").otherwise(F.col("Estado_Cliente")))
        return sheet.where("row_seq % 3 <> 0") if name == "respuestas" else sheet

    inbox, out, morning = f"{tmp_dir}/inbox", f"{tmp_dir}/out", dt.datetime(2027, 1, 9, 8, 0)

    def after(snapshot, minutes):
        snapshots.announce(spark, inbox, snapshot, morning + dt.timedelta(minutes=minutes))
        snapshots.snapshot_stream(spark, inbox, out, f"{tmp_dir}/checkpoint", available_now=True, run_options=OPTIONS).awaitTermination()
        return rows_of(refresh.read_output(spark, out, "scores"))

    def batch(folder):
        return rows_of(ChurnRun(spark, src.load_tables(spark, folder), **OPTIONS).churn_scores())

    first = deliver(spark, sf0001, f"{tmp_dir}/first")
    second = deliver(spark, sf0001, f"{tmp_dir}/second", edited)
    assert_same_rows(after(first, 0), batch(first), ["row_seq"])
    want = batch(second)
    assert_same_rows(after(second, 2), want, ["row_seq"])
    assert refresh.read_output(spark, out, "digest").first()["run_date"] == "09/01/2027"
    # A snapshot announced late, and one without answers, leave the newest scores in place.
    assert_same_rows(after(first, 1), want, ["row_seq"])
    broken = deliver(spark, sf0001, f"{tmp_dir}/broken", lambda name, sheet: None if name == "respuestas" else sheet)
    assert_same_rows(after(broken, 3), want, ["row_seq"])
    rejected = spark.read.parquet(f"{out}/_rejected").where("status <> 'ok'").collect()
    assert [(r.snapshot, r.table_name, r.status) for r in rejected] == [(broken, "Respuestas", "missing")]


def test_a_complete_snapshot_is_accepted_without_counting_its_rows(spark, sf0001, tmp_dir, monkeypatch):
    whole = deliver(spark, sf0001, f"{tmp_dir}/whole")
    empty = deliver(spark, sf0001, f"{tmp_dir}/empty", lambda name, sheet: sheet.limit(0) if name == "preguntas" else sheet)
    missing = deliver(spark, sf0001, f"{tmp_dir}/missing", lambda name, sheet: None if name == "encuestas" else sheet)
    reported, published = [], []
    report = src.source_report
    monkeypatch.setattr(src, "source_report", lambda spark, root, fmt: reported.append(root) or report(spark, root, fmt))
    monkeypatch.setattr(snapshots, "publish_run", lambda run, *_: published.append(run.tables.clientes.count()))
    for snapshot in (whole, empty, missing):
        snapshots.announce(spark, f"{tmp_dir}/inbox", snapshot)
        snapshots.snapshot_stream(spark, f"{tmp_dir}/inbox", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", available_now=True).awaitTermination()
    assert reported == [empty, missing]
    assert published == [spark.read.parquet(f"{sf0001}/clientes.parquet").count()]
