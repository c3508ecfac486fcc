"""Portfolio reports over the scored customer table and the source facts.

"Filtered" reports accept a segment (exact text, 'Todos' keeps all); tiers
always stay those computed over every customer. Every report is one grouped
aggregate whose result has a handful of rows; where a report needs a small
fixed frame (four tiers, three stages, a grid), the frame is built from
literals and the bounded aggregate is joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import (count_where, is_pre_churn, normalize_stage, pct1,
                                        format_measure, run_stamp, segment_filter, tier_filter,
                                        to_number, utc_month)
from retentio.operators.joins import left_join


def _stage_frame(spark, stages, name: str) -> DataFrame:
    """A fixed frame of stages, so a report lists every stage even without rows."""
    return spark.createDataFrame([(i, s) for i, s in enumerate(stages)], f"_ord int, {name} string")


def _on_stages(spark, per_stage: DataFrame, stages, name: str, zero_cols=()) -> DataFrame:
    frame = _stage_frame(spark, stages, name)
    # The grouped side has at most one row per stage: a bounded broadcast.
    out = frame.join(F.broadcast(per_stage), name, "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in zero_cols}
    return out.withColumns(fills).orderBy("_ord").drop("_ord")


def churn_rate(scored: DataFrame) -> DataFrame:
    return scored.agg(
        (F.avg("Churn") * F.lit(100.0)).alias("churn_rate"),
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("Churn") == 1).alias("n_churned"))


def portfolio_counts(scored: DataFrame, segment: str = config.ALL_SEGMENTS,
                     tiers=config.ALERT_TIERS) -> DataFrame:
    listed = F.lit(True)
    if segment != config.ALL_SEGMENTS and "Segmento" in scored.columns:
        listed = listed & F.coalesce(F.col("Segmento") == F.lit(segment), F.lit(False))
    if tiers:
        listed = listed & F.col("Nivel_Riesgo").isin(*tiers)
    return scored.agg(
        F.count(F.lit(1)).alias("n_customers"),
        count_where(F.col("Nivel_Riesgo").isin(*config.ALERT_TIERS)).alias("n_alerts"),
        count_where(F.col("Nivel_Riesgo") == config.TIERS[0]).alias("n_critical"),
        count_where(listed).alias("n_listed"))


def tier_summary(scored: DataFrame, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Always four rows: tier, band, customers, observed churn % and short action."""
    spark = scored.sparkSession
    frame = spark.createDataFrame(
        [(i, t, config.TIER_BANDS[t], config.SHORT_ACTIONS[t]) for i, t in enumerate(config.TIERS)],
        "_ord int, Nivel_Riesgo string, band string, Accion_Corta string")
    counts = (segment_filter(scored, segment).groupBy("Nivel_Riesgo")
              .agg(F.count(F.lit(1)).alias("n"), (F.avg("Churn") * F.lit(100.0)).alias("pct")))
    # At most four grouped rows, so the join is against a bounded table.
    joined = frame.join(F.broadcast(counts), "Nivel_Riesgo", "left")
    return joined.select(
        "Nivel_Riesgo", "band",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_customers"),
        F.coalesce("pct", F.lit(0.0)).alias("churn_pct"),
        "Accion_Corta", "_ord").orderBy("_ord").drop("_ord")


def low_csat_share(scored: DataFrame) -> DataFrame:
    below = F.coalesce(F.col("CSAT_Minimo") < F.lit(config.LOW_CSAT_BELOW), F.lit(False))
    return scored.agg((F.avg(below.cast("double")) * F.lit(100.0)).alias("pct"),
                      F.count(F.lit(1)).alias("n_rows"))


def _journey(scored: DataFrame, prefix: str, scale: float, segment: str) -> DataFrame:
    kept = segment_filter(scored, segment)
    aggs = [(F.avg(f"{prefix}_{config.STAGE_SUFFIX[s]}") * F.lit(scale)).alias(f"v{i}")
            for i, s in enumerate(config.PRE_CHURN_STAGES)]
    row = kept.agg(*aggs)
    pairs = ", ".join(f"'{config.JOURNEY_LABELS[s]}', v{i}" for i, s in enumerate(config.PRE_CHURN_STAGES))
    return row.selectExpr(f"stack({len(config.PRE_CHURN_STAGES)}, {pairs}) as (stage, value)")


def journey_nps(scored: DataFrame, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Mean of the per-customer stage NPS means, one row per pre-churn stage."""
    return _journey(scored, "NPS", 1.0, segment)


def journey_csat(scored: DataFrame, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """20 × mean of the per-customer stage CSAT means (0-100 scale)."""
    return _journey(scored, "CSAT", 20.0, segment)


def journey_by_segment(features: DataFrame) -> DataFrame:
    """journey_nps and journey_csat for every non-null segment at once."""
    aggs = [F.count(F.lit(1)).alias("n_customers")]
    for i, s in enumerate(config.PRE_CHURN_STAGES):
        sfx = config.STAGE_SUFFIX[s]
        aggs += [F.avg(f"NPS_{sfx}").alias(f"n{i}"), (F.avg(f"CSAT_{sfx}") * F.lit(20.0)).alias(f"c{i}")]
    per = features.filter(F.col("Segmento").isNotNull()).groupBy("Segmento").agg(*aggs)
    rows = ", ".join(f"'{config.JOURNEY_LABELS[s]}', n{i}, c{i}" for i, s in enumerate(config.PRE_CHURN_STAGES))
    return per.selectExpr("Segmento", "n_customers",
                          f"stack({len(config.PRE_CHURN_STAGES)}, {rows}) as (stage, nps_value, csat_value)"
                          ).select("Segmento", "stage", "n_customers", "nps_value", "csat_value")


def risk_histogram(scored: DataFrame, segment: str = config.ALL_SEGMENTS,
                   bins: int = config.HISTOGRAM_BINS) -> DataFrame:
    """Rows per (Prob_Churn bin, tier); bin b covers [w(b−1), wb), 100 in the last."""
    width = 100.0 / bins
    b = F.least(F.floor(F.col("Prob_Churn") / F.lit(width)) + F.lit(1), F.lit(bins)).cast("int")
    counts = (segment_filter(scored, segment).filter(F.col("Prob_Churn").isNotNull())
              .groupBy(b.alias("bin"), "Nivel_Riesgo").agg(F.count(F.lit(1)).alias("n")))
    return counts.select(
        "bin",
        ((F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.col("bin") * F.lit(width)).alias("bin_high"),
        "Nivel_Riesgo", "n")


def churn_by_segment(scored: DataFrame, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    kept = segment_filter(scored, segment).filter(F.col("Segmento").isNotNull())
    return kept.groupBy("Segmento").agg(
        (F.avg("Churn") * F.lit(100.0)).alias("churn_pct"),
        F.count(F.lit(1)).alias("n_customers"))


def tier_distribution(scored: DataFrame, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Customers per tier present, share of the kept rows and rank by size."""
    counts = (segment_filter(scored, segment).groupBy("Nivel_Riesgo")
              .agg(F.count(F.lit(1)).alias("n")))
    # At most four rows: windows over the grouped result are bounded.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        "Nivel_Riesgo", "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("Nivel_Riesgo").asc())).alias("rank"))


def alert_name_search(alerts: DataFrame, pattern: str | None, literal: bool = False) -> DataFrame:
    """Alerts whose company name matches a regular expression anywhere (or,
    with literal, holds that very text), case-insensitively with Unicode case folding; '' keeps every alert, and so
    does a table without names."""
    if not pattern or "Razon_Social" not in alerts.columns:
        return alerts
    if literal:
        # Quoted as a whole; an end-of-quote mark in the text itself stands between two quotes.
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    return alerts.filter(F.coalesce(F.col("Razon_Social").rlike("(?iu)" + pattern), F.lit(False)))


def top_order() -> list:
    """Highest probability first, then customer key (nulls last), then sheet row."""
    return [F.col("Prob_Churn").desc(), F.col("N_Cliente").asc_nulls_last(), F.col("row_seq").asc()]


def filtered_customers(scored: DataFrame, segment: str = config.ALL_SEGMENTS,
                       tiers=config.ALERT_TIERS) -> DataFrame:
    return tier_filter(segment_filter(scored, segment), tiers)


def top_customers(scored: DataFrame, segment: str = config.ALL_SEGMENTS, tiers=config.ALERT_TIERS,
                  k: int = config.TOP_CUSTOMERS) -> DataFrame:
    """The k highest probabilities after the filters, with position 1..k."""
    top = filtered_customers(scored, segment, tiers).orderBy(*top_order()).limit(k)
    # The limit leaves at most k rows, so this window is bounded.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*top_order())))


# Column labels of the alert table shown to users.
ALERT_TABLE_LABELS = {
    "Razon_Social": "Empresa",
    "Segmento": "Segmento",
    "Prob_Churn": "Prob. Churn",
    "NPS_Minimo": "NPS Mín.",
    "CSAT_Minimo": "CSAT Mín.",
    "Nivel_Riesgo": "Riesgo",
    "Accion_Corta": "Acción",
}


def alert_table(alerts: DataFrame) -> DataFrame:
    """The alert columns users see, under their display labels (those present), and
    the rank; labels with a dot need backticks when referred to by name."""
    return alerts.select(*[F.col(c).alias(label) for c, label in ALERT_TABLE_LABELS.items()
                           if c in alerts.columns], "rank")


def top_alerts(alerts: DataFrame, pattern: str | None = None, k: int = config.TOP_ALERTS) -> DataFrame:
    """The first k alerts after the name search, as the labelled alert table plus rank."""
    return alert_table(alert_name_search(alerts, pattern).orderBy("rank").limit(k))


def portfolio_headline(scored: DataFrame, metrics: dict, run_ts) -> DataFrame:
    """The headline labels of the portfolio view and digest, formatted for display."""
    run_date, sync_time = run_stamp(run_ts)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("Nivel_Riesgo").isin(*config.ALERT_TIERS)).alias("alerts"),
        count_where(F.col("Nivel_Riesgo") == config.TIERS[0]).alias("critical"),
        (F.avg("Churn") * F.lit(100.0)).alias("churn"))
    return counts.select(
        run_date.alias("run_date"), sync_time.alias("sync_time"),
        format_measure("n", "count").alias("customers"),
        format_measure("alerts", "count").alias("alerts"),
        format_measure("critical", "count").alias("critical"),
        format_measure("churn", "pct1").alias("churn_rate"),
        format_measure(F.lit(float(metrics["auc"])), "dec3").alias("auc"),
        format_measure(F.lit(float(metrics["rec"])), "fraction_pct1").alias("recall"))


def segment_tier_matrix(scored: DataFrame) -> DataFrame:
    return scored.groupBy("Segmento", "Nivel_Riesgo").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg("Churn") * F.lit(100.0)).alias("churn_pct"),
        F.avg("Prob_Churn").alias("mean_prob"))


def industry_churn_report(scored: DataFrame) -> DataFrame:
    return scored.groupBy("Industria").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg("Churn") * F.lit(100.0)).alias("churn_pct"),
        F.avg("Prob_Churn").alias("mean_prob"),
        count_where(F.col("Nivel_Riesgo").isin(*config.ALERT_TIERS)).alias("n_alerts"))


def alert_digest(scored: DataFrame, metrics: dict, run_ts) -> DataFrame:
    """One row for alert recipients: run date, tier counts, churn rate, AUC, recall."""
    return scored.agg(
        count_where(F.col("Nivel_Riesgo") == config.TIERS[0]).alias("n_critico"),
        count_where(F.col("Nivel_Riesgo") == config.TIERS[1]).alias("n_alto"),
        (F.avg("Churn") * F.lit(100.0)).alias("churn_rate"),
    ).select(
        F.lit(run_ts.strftime("%d/%m/%Y")).alias("run_date"),
        "n_critico", "n_alto", "churn_rate",
        F.lit(float(metrics["auc"])).alias("auc"),
        F.lit(float(metrics["rec"])).alias("rec"))


def customer_360(scored: DataFrame, interacciones: DataFrame, encuestas: DataFrame,
                 respuestas: DataFrame) -> DataFrame:
    """Risk plus raw activity volumes and latest contact times per customer row.

    Facts are aggregated per key before the joins (map-side combined), so a
    very large account reaches the join as one row.
    """
    def per_key(df, name, last=None):
        aggs = [F.count(F.lit(1)).alias(name)]
        if last:
            aggs.append(F.max("Marca_Temporal").alias(last))
        return df.filter(F.col("N_Cliente").isNotNull()).groupBy("N_Cliente").agg(*aggs)

    out = scored.select("row_seq", "N_Cliente", "Razon_Social", "Segmento", "Churn",
                        "Prob_Churn", "Nivel_Riesgo")
    out = left_join(out, [per_key(interacciones, "n_interactions", "last_interaction_at"),
                          per_key(encuestas, "n_surveys"),
                          per_key(respuestas, "n_answers", "last_answer_at")], "N_Cliente")
    return out.select(
        "row_seq", "N_Cliente", "Razon_Social", "Segmento", "Churn", "Prob_Churn", "Nivel_Riesgo",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_interactions", "n_surveys", "n_answers")],
        "last_interaction_at", "last_answer_at")


def incident_sla_by_stage(interacciones: DataFrame) -> DataFrame:
    """Resolution hours and SLA breach rate per pre-churn stage, all customers."""
    stage = normalize_stage(F.col("Tipo_Interaccion"))
    hours = to_number(F.col("Tiempo_Resolucion_Horas"))
    rows = (interacciones.select(stage.alias("stage"), hours.alias("hours"))
            .filter(is_pre_churn(F.col("stage"))))
    per_stage = rows.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("hours").alias("n_hours"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
        pct1(count_where(F.col("hours") > config.SLA_HOURS) / F.count(F.lit(1))).alias("pct_over_sla"))
    return _on_stages(interacciones.sparkSession, per_stage, config.PRE_CHURN_STAGES, "stage",
                      ("n_rows", "n_hours"))


def survey_funnel(encuestas: DataFrame, respuestas: DataFrame) -> DataFrame:
    """Per stage: survey rows sent, distinct surveys, answered rows, response rate,
    and distinct surveys that some answer row references."""
    stage = normalize_stage(F.col("Etapa"))
    rows = (encuestas.select(stage.alias("stage"), "ID_Encuesta", "Estado")
            .filter(F.col("stage").isin(*config.ALL_STAGES)))
    per_stage = rows.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("Estado") == config.ANSWERED_STATUS).alias("n_answered"))
    pairs = (rows.filter(F.col("ID_Encuesta").isNotNull())
             .groupBy("stage", "ID_Encuesta").agg(F.lit(1).alias("_one")))
    answered_ids = (respuestas.filter(F.col("ID_Encuesta").isNotNull())
                    .groupBy("ID_Encuesta").agg(F.lit(True).alias("_ref")))
    distinct = (pairs.join(answered_ids, "ID_Encuesta", "left").groupBy("stage")
                .agg(F.count(F.lit(1)).alias("n_surveys"),
                     count_where(F.col("_ref")).alias("n_with_answers")))
    both = (per_stage.join(distinct, "stage", "left")
            .select("stage", "n_rows", "n_surveys", "n_answered",
                    pct1(F.col("n_answered") / F.col("n_rows")).alias("response_rate"),
                    "n_with_answers"))
    return _on_stages(encuestas.sparkSession, both, config.ALL_STAGES, "stage",
                      ("n_rows", "n_surveys", "n_answered", "n_with_answers"))


def question_score_summary(responses: DataFrame) -> DataFrame:
    return (responses.filter(F.col("ID_Pregunta").isNotNull())
            .groupBy("ID_Pregunta")
            .agg(F.max("Tipo_Metrica").alias("Tipo_Metrica"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count("Score").alias("n_scores"),
                 F.avg("Score").alias("mean_score"),
                 F.min("Score").alias("min_score"),
                 F.max("Score").alias("max_score")))


def monthly_satisfaction_trend(responses: DataFrame) -> DataFrame:
    rows = (responses.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin(*config.METRICS)
                             & F.col("Marca_Temporal").isNotNull())
            .select(utc_month("Marca_Temporal").alias("month"), F.col("Tipo_Metrica").alias("metric"),
                    "Score", "Pos"))
    return rows.groupBy("month", "metric").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("Score").alias("n_scores"),
        F.avg("Score").alias("mean_score"),
        F.when(F.col("metric") == config.CSAT, pct1(F.avg("Pos"))).alias("pct_pos"))


def stage_satisfaction_report(responses: DataFrame) -> DataFrame:
    rows = responses.filter(F.col("pre_churn"))
    nps = F.when(F.col("Tipo_Metrica") == config.NPS, F.col("Score"))
    csat = F.when(F.col("Tipo_Metrica") == config.CSAT, F.col("Score"))
    pos = F.when(F.col("Tipo_Metrica") == config.CSAT, F.col("Pos"))
    per_stage = rows.groupBy("Etapa").agg(
        F.count(nps).alias("n_nps"), F.avg(nps).alias("nps_mean"),
        F.count(csat).alias("n_csat"), F.avg(csat).alias("csat_mean"),
        pct1(F.avg(pos)).alias("csat_pct_pos"))
    return _on_stages(responses.sparkSession, per_stage, config.PRE_CHURN_STAGES, "Etapa",
                      ("n_nps", "n_csat"))


def approx_respondents_by_stage(responses: DataFrame, rsd: float = 0.01,
                                exact_below: int = 1000) -> DataFrame:
    """Distinct answering customers per (stage, metric) from HyperLogLog++ sketches.

    Groups whose estimate is under `exact_below` are recounted exactly; those
    groups are small by definition, so the recount is cheap.
    """
    rows = (responses.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin(*config.METRICS)
                             & F.col("N_Cliente").isNotNull())
            .select("Etapa", F.col("Tipo_Metrica").alias("metric"), "N_Cliente"))
    approx = rows.groupBy("Etapa", "metric").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("N_Cliente", rsd).alias("approx"))
    small = approx.filter(F.col("approx") < exact_below).select("Etapa", "metric")
    # At most one row per (stage, metric) pair: a bounded broadcast.
    exact = (rows.join(F.broadcast(small), ["Etapa", "metric"])
             .groupBy("Etapa", "metric", "N_Cliente").agg(F.lit(1).alias("_one"))
             .groupBy("Etapa", "metric").agg(F.count(F.lit(1)).alias("exact")))
    return (approx.join(exact, ["Etapa", "metric"], "left")
            .select("Etapa", "metric", "n_rows",
                    F.coalesce("exact", "approx").cast("long").alias("n_customers")))


def approx_score_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of NPS and CSAT answers per stage from mergeable quantile sketches."""
    rows = responses.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin(*config.METRICS)
                            & F.col("Score").isNotNull())
    q = F.percentile_approx("Score", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("Etapa", F.col("Tipo_Metrica").alias("metric"))
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
            .select("Etapa", "metric", "n_scores", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))

