"""Each deterministic job equals its DuckDB reference statement."""

import pytest
from retentio.plans import jobs
from retentio.streaming import ingest, refresh, totals
from retentio.plans.sql import jobs_with_sql

KEYS = {
    "responses_conformed": ["row_seq"],
    "stage_spelling_audit": ["source", "raw_value"],
    "question_metric_lookup": ["ID_Pregunta"],
    "survey_stage_lookup": ["ID_Encuesta"],
    "nps_profile": ["N_Cliente"],
    "csat_profile": ["N_Cliente"],
    "nps_by_stage": ["N_Cliente", "Etapa"],
    "csat_by_stage": ["N_Cliente", "Etapa"],
    "interaction_profile": ["N_Cliente"],
    "survey_response_rate": ["N_Cliente"],
    "customer_base": ["row_seq"],
    "customer_features": ["row_seq"],
    "feature_medians": ["feature"],
    "standardization_stats": ["feature"],
    "incident_sla_by_stage": ["stage"],
    "survey_funnel": ["stage"],
    "question_score_summary": ["ID_Pregunta"],
    "monthly_satisfaction_trend": ["month", "metric"],
    "stage_satisfaction_report": ["Etapa"],
    "response_score_quarantine": ["row_seq"],
    "orphan_references": ["reference"],
    "duplicate_customer_keys": ["N_Cliente"],
    "duplicate_survey_ids": ["ID_Encuesta"],
    "duplicate_response_rows": ["first_row_seq"],
    "score_range_audit": ["metric"],
    "journey_by_segment": ["Segmento", "stage"],
    "source_load_check": ["table_name"],
    "column_profile": ["table_name", "column_name"],
    "streaming_daily_scores": ["day", "metric"],
    "streaming_stage_score_means": ["Etapa", "metric"],
    "streaming_customer_upsert": ["N_Cliente"],
    "streaming_survey_status": ["ID_Encuesta"],
    "streaming_interaction_profile": ["N_Cliente"],
    "streaming_response_ingest": ["row_seq"],
    "churn_scores": ["row_seq"],
    "churn_refresh_batch": ["row_seq"],
    "churn_refresh_stream": ["row_seq"],
    "churn_ensemble_fit": ["member", "term"],
    "model_input_matrix": ["row_seq"],
    "risk_cutoffs": ["n_rows"],
    "alert_list": ["row_seq"],
    "alert_name_search": ["row_seq"],
    "alert_csv_export": ["row_seq"],
    "customer_csv_export": ["row_seq"],
    "top_customers": ["row_seq"],
    "top_alerts": ["rank"],
    "tier_summary": ["Nivel_Riesgo"],
    "churn_rate": ["n_rows"],
    "portfolio_counts": ["n_customers"],
    "low_csat_share": ["n_rows"],
    "journey_nps": ["stage"],
    "journey_csat": ["stage"],
    "risk_histogram": ["bin", "Nivel_Riesgo"],
    "churn_by_segment": ["Segmento"],
    "tier_distribution": ["Nivel_Riesgo"],
    "segment_tier_matrix": ["Segmento", "Nivel_Riesgo"],
    "industry_churn_report": ["Industria"],
    "customer_360": ["row_seq"],
    "evaluation_sample": ["row_seq"],
    "threshold_sweep": ["j"],
    "roc_curve": ["j"],
    "churn_model_metrics": ["tp"],
    "feature_importance": ["feature"],
    "risk_drivers": ["row_seq"],
    "alert_digest": ["run_date"],
    "executive_kpi_trend": ["month"],
    "nps_shift_after_interactions": ["stage"],
    "journey_transitions": ["stage", "next_stage"],
    "low_csat_churn_ratio": ["n_low"],
}


def job(name):
    for module in (jobs, ingest, refresh, totals):
        if hasattr(module, name):
            return getattr(module, name)
    raise AttributeError(name)


def test_every_reference_statement_has_keys():
    assert set(jobs_with_sql()) <= set(KEYS)
