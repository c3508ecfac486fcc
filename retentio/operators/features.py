"""The per-customer feature table.

customer rows (all of them, repeated keys included)
  ⟕ satisfaction profile (NPS + CSAT, one aggregate over the answers)
  ⟕ interaction profile
  ⟕ survey response rate
then every gap is filled with the column's table-wide median.

The three profiles come out of aggregates keyed by N_Cliente, so they are
already hash-partitioned on the join key; only the customer rows are
shuffled once for the three joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import to_number
from retentio.operators import profiles
from retentio.operators.joins import left_join
from retentio.operators.quantiles import approx_medians, exact_medians
from retentio.operators.responses import responses_conformed
from retentio.sources.tables import SourceTables


def customer_base(clientes: DataFrame) -> DataFrame:
    """Customer rows with churn label, small-business flag and numeric tenure."""
    present = set(clientes.columns)
    text = {c: (F.col(c) if c in present else F.lit(None).cast("string"))
            for c in ("Razon_Social", "Segmento", "Industria")}
    tenure = (to_number(F.col("Antiguedad_Anios")) if "Antiguedad_Anios" in present
              else F.lit(None).cast("double"))
    seg = (F.col("Segmento").eqNullSafe(config.SMALL_BUSINESS_SEGMENT).cast("int")
           if "Segmento" in present else F.lit(0))
    return clientes.select(
        "row_seq", "N_Cliente", "Estado_Cliente",
        text["Razon_Social"].alias("Razon_Social"),
        text["Segmento"].alias("Segmento"),
        text["Industria"].alias("Industria"),
        tenure.alias("Antiguedad_Anios"),
        F.col("Estado_Cliente").eqNullSafe(config.CHURNED_STATUS).cast("int").alias("Churn"),
        seg.alias("Seg_PYME"),
    )


def has_interaction_sources(interacciones: DataFrame) -> bool:
    return {"N_Cliente", "Tipo_Interaccion", "Tiempo_Resolucion_Horas"} <= set(interacciones.columns)


def has_survey_sources(encuestas: DataFrame) -> bool:
    return {"N_Cliente", "Etapa", "Estado"} <= set(encuestas.columns)


def unfilled_features(tables: SourceTables, responses: DataFrame | None = None,
                      satisfaction: DataFrame | None = None) -> DataFrame:
    """customer_base joined to the profiles, gaps still null.

    When the interaction sheet lacks its key, stage or hours column the six
    interaction columns are 0 for everyone; when the survey sheet lacks its
    key, stage or status the response rate is 50.0. A satisfaction profile
    computed earlier can be passed in; its null-key row is ignored.
    """
    if satisfaction is None:
        if responses is None:
            responses = responses_conformed(tables)
        satisfaction = profiles.satisfaction_profile(responses)
    base = customer_base(tables.clientes)
    sat = satisfaction.filter(F.col("N_Cliente").isNotNull())
    nps_cols = [F.when(F.col("_NPS_rows") > 0, F.col(c)).alias(c) for c in config.NPS_COLUMNS]
    csat_cols = [F.when(F.col("_CSAT_rows") > 0, F.col(c)).alias(c) for c in config.CSAT_COLUMNS]
    sat = sat.select("N_Cliente", *nps_cols, *csat_cols)
    rights, fallbacks = [sat], {}
    if has_interaction_sources(tables.interacciones):
        rights.append(profiles.interaction_profile(tables.interacciones))
    else:
        fallbacks.update({c: F.lit(0.0) for c in config.INTERACTION_COLUMNS})
    if has_survey_sources(tables.encuestas):
        rights.append(profiles.survey_response_rate(tables.encuestas))
    else:
        fallbacks["Tasa_Respuesta"] = F.lit(config.DEFAULT_RESPONSE_RATE)
    out = left_join(base, rights, "N_Cliente").withColumns(fallbacks)
    return out.select(*config.FEATURE_TABLE_COLUMNS)


def feature_medians(unfilled: DataFrame, exact: bool = True) -> dict[str, tuple[float | None, int]]:
    """Median and non-null count of every filled column over all customer rows."""
    cols = list(config.FILLED_COLUMNS)
    return exact_medians(unfilled, cols) if exact else approx_medians(unfilled, cols)


def fill_with_medians(unfilled: DataFrame, medians: dict[str, tuple[float | None, int]]) -> DataFrame:
    """Replaces nulls by the given medians; a column null everywhere stays null."""
    fills = {c: F.coalesce(F.col(c), F.lit(m).cast("double"))
             for c, (m, _) in medians.items() if m is not None}
    return unfilled.withColumns(fills)


def medians_frame(spark, medians: dict[str, tuple[float | None, int]]) -> DataFrame:
    rows = [(c, None if m is None else float(m), int(n)) for c, (m, n) in medians.items()]
    return spark.createDataFrame(rows, "feature string, median double, n_values bigint")


def model_features(features: DataFrame) -> DataFrame:
    """row_seq, N_Cliente, Churn and the 22 model features in model order;
    a feature still null everywhere becomes 0."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in config.FEATURES]
    return features.select("row_seq", "N_Cliente", "Churn", *cols)
