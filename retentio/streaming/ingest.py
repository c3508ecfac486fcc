"""Incremental jobs over sheets that keep receiving rows.

Results are kept as change logs: each micro-batch writes the rows it changed,
and the current table is, per key, the row of the highest batch. Stateful
aggregations keep their state in the query's checkpoint, so a restart resumes
without losing or double-counting input.
No watermark is set: rows arriving months after their timestamp still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio import config
from retentio.functions.columns import count_where, is_pre_churn, normalize_stage, pct1, to_number
from retentio.operators import audits
from retentio.operators.responses import RESPONSES_CONFORMED_COLUMNS, responses_conformed
from retentio.session import bounded_broadcast, scratch_dir
from retentio.sources import tables as src
from retentio.sources.conform import conform
from retentio.streaming.changelog import changes, current, write_changes
from retentio.streaming.refresh import (received_rows, received_tables, sheets_stream, store_batch, table_stream)


def _start(frame: DataFrame, process, checkpoint: str, available_now: bool, every: str,
           mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


# ---------------------------------------------------------------- interactions

def interaction_profile_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                               available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    """Per-customer interaction counters kept as streaming state (update mode)."""
    rows = conform(table_stream(spark, root, "Interacciones"), "Interacciones")
    stage = normalize_stage(F.col("Tipo_Interaccion"))
    hours = to_number(F.col("Tiempo_Resolucion_Horas"))
    kept = (rows.filter(F.col("N_Cliente").isNotNull() & is_pre_churn(stage))
            .select("N_Cliente", stage.alias("stage"), hours.alias("hours")))
    counters = kept.groupBy("N_Cliente").agg(
        count_where(F.col("stage") == config.INCIDENT_STAGE).alias("n_incidents"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("hours").alias("sum_hours"),
        F.count("hours").alias("n_hours"),
        F.max("hours").alias("max_hours"),
        count_where(F.col("hours") > config.SLA_HOURS).alias("n_breached"))
    return _start(counters, lambda df, bid: write_changes(df, out, bid, ["N_Cliente"]), checkpoint, available_now, every,
                  mode="update")


def interaction_profile_current(spark: SparkSession, out: str) -> DataFrame:
    c = current(spark, out, ["N_Cliente"])
    n = F.col("n_rows").cast("double")
    inc = F.col("n_incidents").cast("double")
    return c.select(
        "N_Cliente", inc.alias("N_Incidentes"), n.alias("N_Total"),
        F.when(F.col("n_hours") > 0, F.col("sum_hours") / F.col("n_hours")).alias("Tiempo_Prom"),
        F.col("max_hours").alias("Tiempo_Max"),
        pct1(F.col("n_breached") / F.col("n_rows")).alias("Pct_Fuera_SLA"),
        (inc / (n + F.lit(1.0))).alias("Ratio_Incidentes"))


def streaming_interaction_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """interaction_profile maintained incrementally; returns the current table."""
    out = out or scratch_dir(spark, "interaction-profile")
    _run_to_end(interaction_profile_stream(spark, root, f"{out}/profile", f"{out}/_checkpoint",
                                           available_now=True))
    return interaction_profile_current(spark, f"{out}/profile")


# ---------------------------------------------------------------- surveys and customers

def survey_status_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                         available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    rows = conform(table_stream(spark, root, "Encuestas"), "Encuestas")
    latest = (rows.filter(F.col("ID_Encuesta").isNotNull()).groupBy("ID_Encuesta")
              .agg(F.max_by(F.struct("N_Cliente", "Etapa", "Estado"), "row_seq").alias("last"),
                   F.count(F.lit(1)).alias("n_rows")))
    return _start(latest, lambda df, bid: write_changes(df, out, bid, ["ID_Encuesta"]), checkpoint, available_now, every,
                  mode="update")


def survey_status_current(spark: SparkSession, out: str) -> DataFrame:
    c = current(spark, out, ["ID_Encuesta"])
    etapa = F.col("last.Etapa")
    estado = F.col("last.Estado")
    return c.select("ID_Encuesta", F.col("last.N_Cliente").alias("N_Cliente"), etapa.alias("Etapa_raw"),
                    normalize_stage(etapa).alias("Etapa"), estado.alias("Estado"), "n_rows",
                    F.coalesce(estado == config.ANSWERED_STATUS, F.lit(False)).alias("answered"))


def streaming_survey_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current stage and status of every survey key, upserted as rows arrive."""
    out = out or scratch_dir(spark, "survey-status")
    _run_to_end(survey_status_stream(spark, root, f"{out}/surveys", f"{out}/_checkpoint", available_now=True))
    return survey_status_current(spark, f"{out}/surveys")


CUSTOMER_TEXT = ("Estado_Cliente", "Razon_Social", "Segmento", "Industria", "Antiguedad_Anios")


def customer_upsert_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                           available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    rows = conform(table_stream(spark, root, "Clientes"), "Clientes")
    cols = [c for c in CUSTOMER_TEXT if c in rows.columns]
    latest = (rows.filter(F.col("N_Cliente").isNotNull()).groupBy("N_Cliente")
              .agg(F.max_by(F.struct(*cols), "row_seq").alias("last"),
                   F.max("row_seq").alias("last_row_seq"),
                   F.count(F.lit(1)).alias("n_rows")))
    return _start(latest, lambda df, bid: write_changes(df, out, bid, ["N_Cliente"]), checkpoint, available_now, every,
                  mode="update")


def customer_upsert_current(spark: SparkSession, out: str) -> DataFrame:
    c = current(spark, out, ["N_Cliente"])
    present = set(c.select("last.*").columns)
    vals = [(F.col(f"last.{k}") if k in present else F.lit(None).cast("string")).alias(k) for k in CUSTOMER_TEXT]
    return c.select("N_Cliente", "last_row_seq", *vals, "n_rows")


def streaming_customer_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current row per customer key, upserted as customer rows arrive."""
    out = out or scratch_dir(spark, "customer-upsert")
    _run_to_end(customer_upsert_stream(spark, root, f"{out}/customers", f"{out}/_checkpoint",
                                       available_now=True))
    return customer_upsert_current(spark, f"{out}/customers")


# ---------------------------------------------------------------- answers

ANSWER_SHEETS = ("Encuestas", "Preguntas", "Respuestas")


def response_ingest_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                           available_now: bool = False, every: str = "30 seconds") -> StreamingQuery:
    """Resolves streamed answers against the surveys and questions received so far.

    Each batch resolves its new answers, plus earlier answers whose survey or
    question key received a new row in this batch (their stage or metric may
    change), and upserts them into `<out>/clean` by row_seq. Unusable scores of
    new answers go to `<out>/quarantine`.
    """
    columns = {t: src.sheet_schema(spark, root, t).names for t in ANSWER_SHEETS}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            resolve(batch, batch_id)
        finally:
            batch.unpersist()

    def resolve(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, out, batch_id)
        got = received_tables(spark, out, columns)
        if got["Respuestas"] is None:
            return
        new = batch.filter(F.col("_sheet") == "Respuestas").select(*columns["Respuestas"])
        new_surveys = (batch.filter((F.col("_sheet") == "Encuestas") & F.col("ID_Encuesta").isNotNull())
                       .select("ID_Encuesta").distinct())
        new_questions = (batch.filter((F.col("_sheet") == "Preguntas") & F.col("ID_Pregunta").isNotNull())
                         .select("ID_Pregunta").distinct())
        affected = new
        if batch_id:
            earlier = received_rows(spark, out, "Respuestas").where(F.col("batch") < batch_id).select(*columns["Respuestas"])
            revised = (earlier.join(bounded_broadcast(new_surveys), "ID_Encuesta", "left_semi")
                       .unionByName(earlier.join(bounded_broadcast(new_questions), "ID_Pregunta", "left_semi")))
            affected = new.unionByName(revised).dropDuplicates(["row_seq"])
        tables = src.SourceTables(
            clientes=None, interacciones=None,
            encuestas=_conformed_or_empty(spark, got["Encuestas"], "Encuestas", columns),
            preguntas=_conformed_or_empty(spark, got["Preguntas"], "Preguntas", columns),
            respuestas=conform(affected, "Respuestas"))
        clean = responses_conformed(tables).drop("Respuesta")
        write_changes(clean, f"{out}/clean", batch_id, ["row_seq"])
        write_changes(audits.response_score_quarantine(conform(new, "Respuestas")), f"{out}/quarantine", batch_id, [])

    frame = sheets_stream(spark, root, ANSWER_SHEETS)
    return _start(frame, process, checkpoint, available_now, every)


def _conformed_or_empty(spark, df, table, columns):
    if df is None:
        return conform(spark.createDataFrame([], _empty_schema(columns[table])), table)
    return conform(df, table)


def _empty_schema(cols: list[str]) -> str:
    types = {"row_seq": "bigint", "ID_Encuesta": "bigint", "ID_Pregunta": "bigint", "N_Cliente": "bigint",
             "Marca_Temporal": "timestamp"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)


def streaming_response_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean answer table maintained from the answer stream."""
    out = out or scratch_dir(spark, "response-ingest")
    _run_to_end(response_ingest_stream(spark, root, out, f"{out}/_checkpoint", available_now=True))
    return current(spark, f"{out}/clean", ["row_seq"]).select(*RESPONSES_CONFORMED_COLUMNS)


def streaming_response_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return changes(spark, f"{out}/quarantine").drop("batch")
