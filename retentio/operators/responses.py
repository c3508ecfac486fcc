"""Answer rows resolved to their metric, stage and numeric score.

Every satisfaction feature starts from the same table: each answer row with
the metric of its question, the journey stage of its survey and its score as a
number. Lookups take the last sheet row of each key (highest row_seq), and a
null key never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import is_pre_churn, normalize_stage, to_number
from retentio.operators.joins import left_join
from retentio.session import bounded_broadcast
from retentio.sources.tables import SourceTables


def question_metric_lookup(preguntas: DataFrame) -> DataFrame:
    """One row per question key: its metric from the last row, the row count and
    whether answers to it count as NPS or CSAT."""
    last = (preguntas.filter(F.col("ID_Pregunta").isNotNull())
            .groupBy("ID_Pregunta")
            .agg(F.max_by("Tipo_Metrica", "row_seq").alias("Tipo_Metrica"),
                 F.count(F.lit(1)).alias("n_rows")))
    metric = F.col("Tipo_Metrica")
    return last.select(
        "ID_Pregunta", "Tipo_Metrica", "n_rows",
        F.when(metric.isin(*config.METRICS), metric).alias("counts_as"),
    )


def survey_stage_lookup(encuestas: DataFrame) -> DataFrame:
    """One row per survey key, with customer, stage and status of its last row."""
    cols = [c for c in ("N_Cliente", "Etapa", "Estado") if c in encuestas.columns]
    last = (encuestas.filter(F.col("ID_Encuesta").isNotNull())
            .groupBy("ID_Encuesta")
            .agg(F.max_by(F.struct(*cols), "row_seq").alias("last"),
                 F.count(F.lit(1)).alias("n_rows")))
    get = {c: F.col(f"last.{c}") for c in cols}
    none = F.lit(None).cast("string")
    etapa_raw = get.get("Etapa", none)
    estado = get.get("Estado", none)
    return last.select(
        "ID_Encuesta",
        get.get("N_Cliente", F.lit(None).cast("long")).alias("N_Cliente"),
        etapa_raw.alias("Etapa_raw"),
        normalize_stage(etapa_raw).alias("Etapa"),
        estado.alias("Estado"),
        "n_rows",
        F.coalesce(estado == F.lit(config.ANSWERED_STATUS), F.lit(False)).alias("answered"),
    )


class DerivationError(ValueError):
    """The metric or the stage of the answers cannot be derived."""


def responses_conformed(tables: SourceTables) -> DataFrame:
    """Each answer row with Tipo_Metrica, normalised Etapa, Score, Pos and pre_churn.

    The question lookup is tiny and broadcast after a size check; the survey
    lookup grows with the data and is joined by a shuffle on ID_Encuesta.
    Answers whose sheet already carries a metric or stage column skip that
    lookup.
    """
    r = tables.respuestas
    if "Tipo_Metrica" not in r.columns:
        if "ID_Pregunta" not in r.columns or "Tipo_Metrica" not in tables.preguntas.columns \
                or "ID_Pregunta" not in tables.preguntas.columns:
            raise DerivationError("cannot derive Tipo_Metrica for the answers")
        metrics = (question_metric_lookup(tables.preguntas)
                   .select(F.col("ID_Pregunta").alias("_qid"), "Tipo_Metrica"))
        r = (r.join(bounded_broadcast(metrics), r["ID_Pregunta"] == metrics["_qid"], "left")
             .drop("_qid"))
    if "Etapa" not in r.columns:
        e = tables.encuestas
        if "ID_Encuesta" not in r.columns or "ID_Encuesta" not in e.columns \
                or "Etapa" not in e.columns:
            raise DerivationError("cannot derive Etapa for the answers")
        stages = (e.filter(F.col("ID_Encuesta").isNotNull())
                  .groupBy("ID_Encuesta")
                  .agg(F.max_by("Etapa", "row_seq").alias("Etapa")))
        r = left_join(r, stages, "ID_Encuesta")
    stage = normalize_stage(F.col("Etapa"))
    score = to_number(F.col("Respuesta"))
    optional = {c: (F.col(c) if c in r.columns else F.lit(None).cast("long"))
                for c in ("ID_Encuesta", "ID_Pregunta")}
    out = r.select(
        "row_seq", "N_Cliente",
        optional["ID_Encuesta"].alias("ID_Encuesta"),
        optional["ID_Pregunta"].alias("ID_Pregunta"),
        "Tipo_Metrica",
        stage.alias("Etapa"),
        score.alias("Score"),
        F.when(score.isNotNull(), (score >= F.lit(config.CSAT_POSITIVE_FROM)).cast("int")).alias("Pos"),
        is_pre_churn(stage).alias("pre_churn"),
        *([F.col("Marca_Temporal")] if "Marca_Temporal" in r.columns else []),
        F.col("Respuesta"),
    )
    return out


RESPONSES_CONFORMED_COLUMNS = (
    "row_seq", "N_Cliente", "ID_Encuesta", "ID_Pregunta", "Tipo_Metrica", "Etapa",
    "Score", "Pos", "pre_churn",
)


def satisfaction_rows(responses: DataFrame) -> DataFrame:
    """Answers that feed features: NPS or CSAT, pre-churn stage."""
    return responses.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin(*config.METRICS))
