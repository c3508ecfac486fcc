"""Risk tiers, actions and alerts from the churn probability.

Cutoffs are exact percentiles (P50, P75, P90) of the unrounded probability over
every customer row; a row at or above a cutoff takes the higher tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.operators.ordering import global_rank
from retentio.operators.quantiles import exact_percentiles


def risk_cutoffs(scored: DataFrame, p: str = "p", exact: bool = True,
                 accuracy: int = 10_000) -> dict[str, float | None]:
    """{'p50', 'p75', 'p90', 'n_rows'} of the unrounded probability column."""
    probs = [0.5, 0.75, 0.9]
    if exact:
        values = exact_percentiles(scored, [p], probs)[p]
        n = scored.agg(F.count(p)).first()[0]
    else:
        row = scored.agg(F.percentile_approx(p, probs, accuracy).alias("q"),
                         F.count(p).alias("n")).first()
        values, n = (row["q"] or [None] * 3), row["n"]
    return {"p50": values[0], "p75": values[1], "p90": values[2], "n_rows": n}


def tier(p: str, cutoffs: dict) -> F.Column:
    """'CRÍTICO' if p ≥ P90, 'ALTO' if ≥ P75, 'MEDIO' if ≥ P50, else 'BAJO'."""
    c = F.col(p)
    t = config.TIERS
    return (F.when(c >= F.lit(cutoffs["p90"]), F.lit(t[0]))
            .when(c >= F.lit(cutoffs["p75"]), F.lit(t[1]))
            .when(c >= F.lit(cutoffs["p50"]), F.lit(t[2]))
            .otherwise(F.lit(t[3])))


def _lookup(tier_col: str, mapping: dict[str, str]) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(tier_col) == k, F.lit(v)) if expr is None else expr.when(F.col(tier_col) == k, F.lit(v))
    return expr


def with_tiers(scored: DataFrame, cutoffs: dict, p: str = "p") -> DataFrame:
    """Adds Nivel_Riesgo, Accion_Recomendada and Accion_Corta."""
    out = scored.withColumn("Nivel_Riesgo", tier(p, cutoffs))
    return out.withColumns({
        "Accion_Recomendada": _lookup("Nivel_Riesgo", config.LONG_ACTIONS),
        "Accion_Corta": _lookup("Nivel_Riesgo", config.SHORT_ACTIONS),
    })


def alert_list(scored: DataFrame) -> DataFrame:
    """Rows in the two highest tiers, with rank 1..n by probability (highest
    first), then customer key, then sheet row."""
    alerts = scored.filter(F.col("Nivel_Riesgo").isin(*config.ALERT_TIERS))
    order = [F.col("Prob_Churn").desc(), F.col("N_Cliente").asc_nulls_last(), F.col("row_seq").asc()]
    return global_rank(alerts, order, "rank")
