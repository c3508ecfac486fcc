"""Per-customer profiles: satisfaction answers, service interactions, surveys.

Each profile is one grouped aggregate keyed by N_Cliente. All aggregates are
algebraic (counts, sums, min, max, max_by, moments), so Spark combines them
map-side before the shuffle and one very large account costs no more than a
small one. NPS and CSAT come out of a single pass over the answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import count_where, is_pre_churn, normalize_stage, pct1, to_number
from retentio.operators.responses import DerivationError, satisfaction_rows

NPS_PROFILE_COLUMNS = ("N_Cliente",) + config.NPS_COLUMNS
CSAT_PROFILE_COLUMNS = ("N_Cliente",) + config.CSAT_COLUMNS


def _metric_aggregates(metric: str, prefix: str) -> list:
    is_m = F.col("Tipo_Metrica") == F.lit(metric)
    s = F.when(is_m, F.col("Score"))
    aggs = [count_where(is_m).alias(f"_{prefix}_rows")]
    if metric == config.NPS:
        aggs += [
            F.avg(s).alias("NPS_Promedio"),
            F.min(s).alias("NPS_Minimo"),
            F.max(s).alias("NPS_Maximo"),
            # Last answer in sheet order: the ordering is nulled where the score
            # is null, so a trailing blank answer does not win.
            F.max_by(s, F.when(s.isNotNull(), F.col("row_seq"))).alias("NPS_Ultimo"),
            F.stddev_samp(s).alias("NPS_Std"),
        ]
    else:
        aggs += [
            F.avg(s).alias("CSAT_Promedio"),
            F.min(s).alias("CSAT_Minimo"),
            pct1(F.avg(F.when(is_m, F.col("Pos")))).alias("CSAT_PctPos"),
        ]
    for stage in config.PRE_CHURN_STAGES:
        aggs.append(F.avg(F.when(is_m & (F.col("Etapa") == stage), F.col("Score")))
                    .alias(f"{prefix}_{config.STAGE_SUFFIX[stage]}"))
    return aggs


def satisfaction_profile(responses: DataFrame, include_unkeyed: bool = False) -> DataFrame:
    """NPS and CSAT features of every customer with a pre-churn NPS or CSAT answer.

    Carries _NPS_rows and _CSAT_rows so callers can keep the customers of one
    metric only. With include_unkeyed, answers without a customer key form
    one more row (null key), so the table also tells whether any NPS or CSAT
    answer exists at all.
    """
    rows = satisfaction_rows(responses)
    if not include_unkeyed:
        rows = rows.filter(F.col("N_Cliente").isNotNull())
    return rows.groupBy("N_Cliente").agg(
        *_metric_aggregates(config.NPS, "NPS"), *_metric_aggregates(config.CSAT, "CSAT"))


def check_metric_presence(satisfaction: DataFrame) -> None:
    """Raises when no pre-churn NPS answers or no pre-churn CSAT answers exist.

    Reads a satisfaction profile built with include_unkeyed (one row per
    customer), not the answers themselves.
    """
    row = satisfaction.agg(F.sum("_NPS_rows").alias("nps"), F.sum("_CSAT_rows").alias("csat")).first()
    if not row["nps"] or not row["csat"]:
        raise DerivationError("no NPS or no CSAT answers in the pre-churn stages")


def nps_profile(responses: DataFrame) -> DataFrame:
    prof = satisfaction_profile(responses)
    return prof.filter(F.col("_NPS_rows") > 0).select(*NPS_PROFILE_COLUMNS)


def csat_profile(responses: DataFrame) -> DataFrame:
    prof = satisfaction_profile(responses)
    return prof.filter(F.col("_CSAT_rows") > 0).select(*CSAT_PROFILE_COLUMNS)


def score_by_stage(responses: DataFrame, metric: str) -> DataFrame:
    """Per (customer, pre-churn stage): answers with a score and their mean;
    for CSAT also the positive share."""
    rows = (satisfaction_rows(responses)
            .filter((F.col("Tipo_Metrica") == metric) & F.col("N_Cliente").isNotNull()))
    aggs = [F.count("Score").alias("n_answers"), F.avg("Score").alias("mean_score")]
    if metric == config.CSAT:
        aggs.append(pct1(F.avg("Pos")).alias("pct_pos"))
    return rows.groupBy("N_Cliente", "Etapa").agg(*aggs)


def interaction_profile(interacciones: DataFrame) -> DataFrame:
    """Incident count, volume, resolution hours, SLA breach rate and incident ratio.

    Counts cover the three pre-churn stages; null hours stay in the breach
    denominator as not breached.
    """
    stage = normalize_stage(F.col("Tipo_Interaccion"))
    hours = to_number(F.col("Tiempo_Resolucion_Horas"))
    rows = (interacciones
            .filter(F.col("N_Cliente").isNotNull() & is_pre_churn(stage))
            .select("N_Cliente", stage.alias("stage"), hours.alias("hours")))
    prof = rows.groupBy("N_Cliente").agg(
        count_where(F.col("stage") == config.INCIDENT_STAGE).cast("double").alias("N_Incidentes"),
        F.count(F.lit(1)).cast("double").alias("N_Total"),
        F.avg("hours").alias("Tiempo_Prom"),
        F.max("hours").alias("Tiempo_Max"),
        pct1(count_where(F.col("hours") > config.SLA_HOURS) / F.count(F.lit(1))).alias("Pct_Fuera_SLA"),
    )
    return prof.withColumn(
        "Ratio_Incidentes", F.col("N_Incidentes") / (F.col("N_Total") + F.lit(1.0)))


def survey_response_rate(encuestas: DataFrame) -> DataFrame:
    """Percent of each customer's pre-churn survey rows answered ('Respondida' exactly)."""
    stage = normalize_stage(F.col("Etapa"))
    rows = encuestas.filter(F.col("N_Cliente").isNotNull() & is_pre_churn(stage))
    return rows.groupBy("N_Cliente").agg(
        pct1(count_where(F.col("Estado") == config.ANSWERED_STATUS) / F.count(F.lit(1)))
        .alias("Tasa_Respuesta"))
