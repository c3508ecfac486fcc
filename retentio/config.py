"""Business constants of the churn engine.

Every value that decides a result lives here, so a data team can see in one
place what the job assumes: accepted spellings, the stage map, the SLA limit,
the model schedule, the tier rules and the action texts.
"""

from __future__ import annotations

from dataclasses import dataclass

# Journey-stage spellings that are rewritten to a canonical stage, exactly as
# typed (case and accents matter); any other value passes through unchanged.
STAGE_MAP: dict[str, str] = {
    "Comercialización": "Comercializacion",
    "comercializacion": "Comercializacion",
    "Implementación": "Implementacion",
    "implementacion": "Implementacion",
    "incidente": "Incidente",
    "Baja de Servicio": "Baja de servicio",
    "baja de servicio": "Baja de servicio",
    "Baja": "Baja de servicio",
}

# Stages before cancellation, in journey order; only these feed the features.
PRE_CHURN_STAGES: tuple[str, ...] = ("Comercializacion", "Implementacion", "Incidente")
CANCELLATION_STAGE = "Baja de servicio"
ALL_STAGES: tuple[str, ...] = PRE_CHURN_STAGES + (CANCELLATION_STAGE,)
# Stands for the stage after a customer's last interaction.
NO_NEXT_STAGE = "ninguna"
# Customers with a smaller percentage of positive CSAT answers count as unhappy.
LOW_CSAT_PERCENT = 60.0

# Stage labels used by the journey reports (with accents, as shown to users).
JOURNEY_LABELS: dict[str, str] = {
    "Comercializacion": "Comercialización",
    "Implementacion": "Implementación",
    "Incidente": "Incidente",
}

# Column suffix of the per-stage means: the stage's first four letters.
STAGE_SUFFIX: dict[str, str] = {s: s[:4] for s in PRE_CHURN_STAGES}

INCIDENT_STAGE = "Incidente"
NPS = "NPS"
CSAT = "CSAT"
METRICS: tuple[str, ...] = (NPS, CSAT)
ANSWERED_STATUS = "Respondida"
CHURNED_STATUS = "Inactivo"
SMALL_BUSINESS_SEGMENT = "PYME"
ALL_SEGMENTS = "Todos"

SLA_HOURS = 48.0
CSAT_POSITIVE_FROM = 4.0
LOW_CSAT_BELOW = 2.5
DEFAULT_RESPONSE_RATE = 50.0

# Scale bounds used by the answer audit: NPS 0-10 and CSAT 1-5 inclusive.
SCORE_SCALES: dict[str, tuple[float, float]] = {NPS: (0.0, 10.0), CSAT: (1.0, 5.0)}

# The 22 model features, in model order.
FEATURES: tuple[str, ...] = (
    "NPS_Promedio", "NPS_Minimo", "NPS_Maximo", "NPS_Ultimo", "NPS_Std",
    "CSAT_Promedio", "CSAT_Minimo", "CSAT_PctPos", "NPS_Come", "NPS_Impl",
    "NPS_Inci", "CSAT_Come", "CSAT_Impl", "CSAT_Inci", "N_Incidentes",
    "Ratio_Incidentes", "Tiempo_Prom", "Tiempo_Max", "Pct_Fuera_SLA",
    "Tasa_Respuesta", "Antiguedad_Anios", "Seg_PYME",
)

NPS_COLUMNS: tuple[str, ...] = (
    "NPS_Promedio", "NPS_Minimo", "NPS_Maximo", "NPS_Ultimo", "NPS_Std",
    "NPS_Come", "NPS_Impl", "NPS_Inci",
)
CSAT_COLUMNS: tuple[str, ...] = (
    "CSAT_Promedio", "CSAT_Minimo", "CSAT_PctPos", "CSAT_Come", "CSAT_Impl", "CSAT_Inci",
)
INTERACTION_COLUMNS: tuple[str, ...] = (
    "N_Incidentes", "N_Total", "Tiempo_Prom", "Tiempo_Max", "Pct_Fuera_SLA", "Ratio_Incidentes",
)
CUSTOMER_COLUMNS: tuple[str, ...] = (
    "row_seq", "N_Cliente", "Estado_Cliente", "Razon_Social", "Segmento", "Industria",
    "Antiguedad_Anios", "Churn", "Seg_PYME",
)
# Columns whose nulls are filled with the table-wide median.
FILLED_COLUMNS: tuple[str, ...] = (
    ("Antiguedad_Anios",) + NPS_COLUMNS + CSAT_COLUMNS + INTERACTION_COLUMNS + ("Tasa_Respuesta",)
)
FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    CUSTOMER_COLUMNS + NPS_COLUMNS + CSAT_COLUMNS + INTERACTION_COLUMNS + ("Tasa_Respuesta",)
)
SCORE_COLUMNS: tuple[str, ...] = ("Prob_Churn", "Nivel_Riesgo", "Accion_Recomendada", "Accion_Corta")
SCORED_TABLE_COLUMNS: tuple[str, ...] = FEATURE_TABLE_COLUMNS + SCORE_COLUMNS

SCALE_EPSILON = 1e-8
LOGIT_CLIP = 500.0
PROB_CLIP = 1e-10


@dataclass(frozen=True)
class Member:
    """One logistic regression of the churn ensemble."""

    member: int
    step: float
    steps: int
    l2: float
    double_positives: bool
    blend: float


# Ensemble members: step size, number of full-batch steps, L2 strength,
# whether churned rows weigh twice, and blend weight.
MEMBERS: tuple[Member, ...] = (
    Member(1, 0.08, 1000, 0.02, False, 0.25),
    Member(2, 0.05, 1200, 0.003, False, 0.35),
    Member(3, 0.06, 1000, 0.01, True, 0.40),
)

# Risk tiers from highest to lowest, with the percentile that opens each tier.
TIERS: tuple[str, ...] = ("CRÍTICO", "ALTO", "MEDIO", "BAJO")
TIER_PERCENTILES: tuple[float, ...] = (0.9, 0.75, 0.5)
ALERT_TIERS: tuple[str, ...] = ("CRÍTICO", "ALTO")
TIER_BANDS: dict[str, str] = {
    "CRÍTICO": "P90 - P100",
    "ALTO": "P75 - P90",
    "MEDIO": "P50 - P75",
    "BAJO": "P0 - P50",
}
SHORT_ACTIONS: dict[str, str] = {
    "CRÍTICO": "Contacto inmediato",
    "ALTO": "Llamado ejecutivo",
    "MEDIO": "Seguimiento",
    "BAJO": "Monitoreo normal",
}
LONG_ACTIONS: dict[str, str] = {
    "CRÍTICO": "Contacto inmediato — analista senior + oferta de retención",
    "ALTO": "Llamada proactiva del analista en las próximas 48 horas",
    "MEDIO": "Revisar incidentes + enviar encuesta de satisfacción",
    "BAJO": "Monitoreo mensual estándar",
}

EVAL_SEED = 42
EVAL_TRAIN_SHARE = 0.75
F1_GRID_POINTS = 200
ROC_GRID_POINTS = 100
DEFAULT_THRESHOLD = 0.5
F1_FLOOR = 1e-8
HISTOGRAM_BINS = 40
TOP_ALERTS = 8
TOP_CUSTOMERS = 100
