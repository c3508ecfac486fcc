"""Runnable jobs: each takes a Spark session and a source root and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs over the same
root share one cached scoring run (see `retentio.plans.scoring`), so the
model is fitted once per session and snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from retentio import config
from retentio.operators import audits, evaluation, features, model, profiles, reports, responses, trends
from retentio.plans.scoring import report_for, run_for
from retentio.sources import tables as src


def _tables(spark: SparkSession, root: str, fmt: str | None = None) -> src.SourceTables:
    return run_for(spark, root, fmt).tables


def _within(spark: SparkSession, root: str, segment: str) -> tuple[DataFrame, str]:
    """The scored customers and the segment to keep: all when the customer sheet has no segments."""
    run = run_for(spark, root)
    return run.scored, segment if "Segmento" in run.tables.clientes.columns else config.ALL_SEGMENTS


def _shown_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts without the text columns that the customer sheet lacks."""
    run = run_for(spark, root)
    return run.alerts.drop(*({"Razon_Social", "Segmento"} - set(run.tables.clientes.columns)))


def _raw(spark: SparkSession, root: str, table: str, fmt: str | None = None) -> DataFrame:
    return src.raw_table(spark, root, table, fmt or src.source_format(spark, root))


# ------------------------------------------------------------------ sources

def source_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Which of the five tables were found, their row counts and whether the run may go on."""
    return src.report_frame(spark, report_for(spark, root))


# ------------------------------------------------------------------ answers and lookups

def responses_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Every answer row with metric, normalised stage, numeric score and positive flag."""
    return run_for(spark, root).responses.select(*responses.RESPONSES_CONFORMED_COLUMNS)


def question_metric_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The metric each question key resolves to (last sheet row wins)."""
    return responses.question_metric_lookup(_tables(spark, root).preguntas)


def survey_stage_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The stage, status and customer each survey key resolves to (last sheet row wins)."""
    return responses.survey_stage_lookup(_tables(spark, root).encuestas)


def stage_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw stage spelling, its row count, normalised stage and whether it feeds features."""
    return audits.stage_spelling_audit(_raw(spark, root, "Interacciones"), _raw(spark, root, "Encuestas"))


# ------------------------------------------------------------------ profiles

def nps_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer NPS statistics over pre-churn stages."""
    return profiles.nps_profile(run_for(spark, root).responses)


def nps_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per (customer, pre-churn stage): NPS answers with a score and their mean."""
    return profiles.score_by_stage(run_for(spark, root).responses, config.NPS)


def csat_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer CSAT statistics over pre-churn stages."""
    return profiles.csat_profile(run_for(spark, root).responses)


def csat_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per (customer, pre-churn stage): CSAT answers, their mean and positive share."""
    return profiles.score_by_stage(run_for(spark, root).responses, config.CSAT)


def interaction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer incident count, volume, resolution hours, SLA breach rate, incident ratio."""
    return profiles.interaction_profile(_tables(spark, root).interacciones)


def survey_response_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer percent of pre-churn surveys answered."""
    return profiles.survey_response_rate(_tables(spark, root).encuestas)


def customer_base(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with churn label, small-business flag and numeric tenure."""
    return features.customer_base(_tables(spark, root).clientes)


# ------------------------------------------------------------------ features

def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The median-filled per-customer feature table."""
    run = run_for(spark, root)
    return run.written("features", run.features.select(*config.FEATURE_TABLE_COLUMNS))


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """The exact table-wide medians that fill feature gaps, with non-null counts."""
    return features.medians_frame(spark, run_for(spark, root).medians)


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based medians of the same columns (rank error about 0.0001·n)."""
    run = run_for(spark, root)
    return features.medians_frame(spark, features.feature_medians(run.unfilled, exact=False))


def standardization_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population standard deviation of each model feature."""
    return model.stats_frame(spark, run_for(spark, root).stats)


def model_input_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The standardised design matrix and label, one row per customer row."""
    return run_for(spark, root).design


# ------------------------------------------------------------------ model and scores

def churn_ensemble_fit(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the three ensemble members after the fixed full-batch schedule."""
    run = run_for(spark, root)
    return run.written("weights", run.weights_frame())


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer row with churn probability, risk tier and recommended action."""
    run = run_for(spark, root)
    return run.written("scores", run.churn_scores())


def churn_converged_fit(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the three members solved to their optimum (L-BFGS)."""
    return run_for(spark, root, solver="converged").weights_frame()


def churn_converged_scores(spark: SparkSession, root: str) -> DataFrame:
    """churn_scores with the converged ensemble."""
    return run_for(spark, root, solver="converged").churn_scores()


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Blended weight of each model feature (standardised units), ranked by size."""
    return model.feature_importance(spark, run_for(spark, root).weights)


def risk_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per customer row, the three features raising its churn risk most."""
    run = run_for(spark, root)
    return model.risk_drivers(run.scored, run.stats, run.weights)


def risk_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """The exact P50, P75 and P90 of the churn probability that split the tiers."""
    c = run_for(spark, root).cutoffs
    return spark.createDataFrame([(c["p50"], c["p75"], c["p90"], c["n_rows"])],
                                 "p50 double, p75 double, p90 double, n_rows bigint")


def approx_risk_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based tier cutoffs for very large portfolios."""
    from retentio.operators.risk import risk_cutoffs as cutoffs_of
    c = cutoffs_of(run_for(spark, root).unranked, exact=False)
    return spark.createDataFrame([(c["p50"], c["p75"], c["p90"], c["n_rows"])],
                                 "p50 double, p75 double, p90 double, n_rows bigint")


# ------------------------------------------------------------------ evaluation

def evaluation_sample(spark: SparkSession, root: str) -> DataFrame:
    """The seeded stratified in-sample evaluation rows."""
    return run_for(spark, root).sample


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at 200 evenly spaced thresholds."""
    return evaluation.threshold_sweep(run_for(spark, root).sample)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """The 100-point ROC curve in integration order."""
    return evaluation.roc_curve(run_for(spark, root).sample)


def churn_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 threshold, confusion counts, accuracy, precision, recall, F1 and AUC."""
    run = run_for(spark, root)
    return run.written("metrics", evaluation.metrics_frame(spark, run.metrics))


# ------------------------------------------------------------------ alerts and reports

def alert_list(spark: SparkSession, root: str) -> DataFrame:
    """Customers in the two highest tiers, ranked by churn probability."""
    run = run_for(spark, root)
    return run.written("alerts", run.alerts)


def alert_name_search(spark: SparkSession, root: str, pattern: str = "", literal: bool = False) -> DataFrame:
    """Alerts whose company name matches a regular expression, or holds a literal text; all of them when the customer sheet has no names."""
    run = run_for(spark, root)
    return reports.alert_name_search(run.alerts, pattern if "Razon_Social" in run.tables.clientes.columns else None, literal)


def top_alerts(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """The first eight alerts after the company-name search (segment ignored)."""
    return reports.top_alerts(_shown_alerts(spark, root), pattern)


def top_customers(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS,
                  tiers=config.ALERT_TIERS) -> DataFrame:
    """The 100 highest-risk customers after the segment and tier filters."""
    return reports.top_customers(*_within(spark, root, segment), tiers).drop("p")


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Observed portfolio churn rate in percent."""
    return reports.churn_rate(run_for(spark, root).scored)


def portfolio_counts(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS,
                     tiers=config.ALERT_TIERS) -> DataFrame:
    """Customers, alerts, critical customers and the filtered list size."""
    return reports.portfolio_counts(*_within(spark, root, segment), tiers)


def tier_summary(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Four rows: customers, observed churn, band and action per tier."""
    return reports.tier_summary(*_within(spark, root, segment))


def low_csat_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent of customers whose lowest CSAT answer is under 2.5."""
    return reports.low_csat_share(run_for(spark, root).scored)


def journey_nps(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Mean NPS per journey stage across customers."""
    return reports.journey_nps(*_within(spark, root, segment))


def journey_csat(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Mean CSAT per journey stage across customers, on a 0-100 scale."""
    return reports.journey_csat(*_within(spark, root, segment))


def journey_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Journey NPS and CSAT per stage for every segment."""
    return reports.journey_by_segment(run_for(spark, root).features)


def risk_histogram(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Churn probability in 40 equal bins, split by tier."""
    return reports.risk_histogram(*_within(spark, root, segment))


def churn_by_segment(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Observed churn percent per segment."""
    return reports.churn_by_segment(*_within(spark, root, segment))


def tier_distribution(spark: SparkSession, root: str, segment: str = config.ALL_SEGMENTS) -> DataFrame:
    """Customers per tier present, with share and rank."""
    return reports.tier_distribution(*_within(spark, root, segment))


def segment_tier_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Segment × tier: customers, observed churn and mean predicted probability."""
    return reports.segment_tier_matrix(run_for(spark, root).scored)


def industry_churn_report(spark: SparkSession, root: str) -> DataFrame:
    """Per industry: customers, observed churn, mean probability and alerts."""
    return reports.industry_churn_report(run_for(spark, root).scored)


def alert_digest(spark: SparkSession, root: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The digest row for alert recipients."""
    run = run_for(spark, root)
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    return reports.alert_digest(run.scored, run.metrics, ts)


def portfolio_headline(spark: SparkSession, root: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Formatted headline labels: run date, sync time, customers, alerts, churn rate, AUC, recall."""
    run = run_for(spark, root)
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    return reports.portfolio_headline(run.scored, run.metrics, ts)


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Risk plus raw activity volumes and latest contact times per customer row."""
    run = run_for(spark, root)
    t = run.tables
    return reports.customer_360(run.scored, t.interacciones, t.encuestas, t.respuestas)


def incident_sla_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Resolution time and SLA breach rate per pre-churn stage."""
    return reports.incident_sla_by_stage(_tables(spark, root).interacciones)


def survey_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Surveys sent, answered and actually answered per journey stage."""
    t = _tables(spark, root)
    return reports.survey_funnel(t.encuestas, t.respuestas)


def question_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per question: resolved metric, answer volume and score statistics."""
    return reports.question_score_summary(run_for(spark, root).responses)


def monthly_satisfaction_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly NPS and CSAT answer means by answer time."""
    return reports.monthly_satisfaction_trend(run_for(spark, root).responses)


def executive_kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter score and positive CSAT share per month, with the change from the month before."""
    return trends.executive_kpi_trend(run_for(spark, root).responses)


def nps_shift_after_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Mean NPS answer just before and just after interactions, per journey stage."""
    run = run_for(spark, root)
    return trends.nps_shift_after_interactions(run.tables.interacciones, run.responses)


def journey_transitions(spark: SparkSession, root: str) -> DataFrame:
    """What customers do next after each journey stage, and how soon."""
    return trends.journey_transitions(_tables(spark, root).interacciones)


def low_csat_churn_ratio(spark: SparkSession, root: str) -> DataFrame:
    """How many times likelier customers with under 60% positive CSAT answers are to churn."""
    return trends.low_csat_churn_ratio(customer_base(spark, root), csat_profile(spark, root))


def stage_satisfaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer-level NPS and CSAT per pre-churn stage."""
    return reports.stage_satisfaction_report(run_for(spark, root).responses)


def approx_respondents_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct answering customers per stage and metric."""
    return reports.approx_respondents_by_stage(run_for(spark, root).responses)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate answer quartiles per stage and metric."""
    return reports.approx_score_quantiles(run_for(spark, root).responses)


# ------------------------------------------------------------------ audits

def response_score_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows with a present but unusable score, with the reason."""
    run = run_for(spark, root)
    return run.written("quarantine", audits.response_score_quarantine(run.tables.respuestas))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose reference is null or points nowhere."""
    return audits.orphan_references(_tables(spark, root))


def duplicate_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys entered more than once and whether the copies disagree."""
    return audits.duplicate_customer_keys(_raw(spark, root, "Clientes"))


def duplicate_survey_ids(spark: SparkSession, root: str) -> DataFrame:
    """Survey keys entered more than once and the row the stage lookup uses."""
    return audits.duplicate_survey_ids(_raw(spark, root, "Encuestas"))


def duplicate_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows submitted more than once with identical content."""
    return audits.duplicate_response_rows(_raw(spark, root, "Respuestas"))


def score_range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: missing, unusable, out-of-scale and fractional answers."""
    return audits.score_range_audit(run_for(spark, root).responses)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and distinct values of every source column."""
    names = {"Clientes": "clientes", "Interacciones": "interacciones", "Encuestas": "encuestas",
             "Preguntas": "preguntas", "Respuestas": "respuestas"}
    return audits.column_profile({label: _raw(spark, root, t) for t, label in names.items()})



# ------------------------------------------------------------------ exports

def _scored_schema(spark: SparkSession, root: str):
    return run_for(spark, root).churn_scores().schema


def export_alerts(spark: SparkSession, root: str, path: str) -> str:
    """Writes the full alert list, in rank order and without the rank, as one CSV file."""
    from retentio.sources.sinks import write_csv
    alerts = run_for(spark, root).alerts
    ordered = alerts.orderBy("rank").select(*config.SCORED_TABLE_COLUMNS)
    return write_csv(ordered, path)


def export_customers(spark: SparkSession, root: str, path: str, segment: str = config.ALL_SEGMENTS,
                     tiers=config.ALERT_TIERS) -> str:
    """Writes the filtered customer list, unsorted and uncut, as one CSV file."""
    from retentio.sources.sinks import write_csv
    rows = reports.filtered_customers(*_within(spark, root, segment), tiers)
    return write_csv(rows.select(*config.SCORED_TABLE_COLUMNS), path)


def alert_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exports the alert list as CSV and returns the file read back."""
    from retentio.session import scratch_dir
    from retentio.sources.sinks import read_csv
    path = path or f"{scratch_dir(spark, 'export')}/alerts"
    export_alerts(spark, root, path)
    return read_csv(spark, path, _scored_schema(spark, root))


def customer_csv_export(spark: SparkSession, root: str, path: str | None = None,
                        segment: str = config.ALL_SEGMENTS, tiers=config.ALERT_TIERS) -> DataFrame:
    """Exports the filtered customer list as CSV and returns the file read back."""
    from retentio.session import scratch_dir
    from retentio.sources.sinks import read_csv
    path = path or f"{scratch_dir(spark, 'export')}/customers"
    export_customers(spark, root, path, segment, tiers)
    return read_csv(spark, path, _scored_schema(spark, root))
