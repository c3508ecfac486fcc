"""Data-quality audits of the raw source sheets.

They show what the cleaning rules do to the data: which stage spellings are
rewritten or dropped, which scores cannot be used, which references point
nowhere, and which keys or rows are entered more than once. Audits read the
sheets as stored (blank text stays '') unless a rule says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio import config
from retentio.functions.columns import count_where, is_pre_churn, normalize_stage, to_number

NON_FINITE_WORDS = ("nan", "inf", "+inf", "-inf", "infinity")


def stage_spelling_audit(interacciones_raw: DataFrame, encuestas_raw: DataFrame) -> DataFrame:
    """Per (source, raw stage value): rows, normalised value and whether it feeds features."""
    def per(df, source, column):
        return (df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                .withColumn("source", F.lit(source)))
    both = per(interacciones_raw, "interacciones", "Tipo_Interaccion").unionByName(
        per(encuestas_raw, "encuestas", "Etapa"))
    raw = F.col("raw_value")
    normalised = F.when(raw.isNotNull() & (raw != F.lit("")), normalize_stage(raw))
    return both.select("source", "raw_value", "n_rows", normalised.alias("normalised"),
                       is_pre_churn(normalised).alias("pre_churn"))


def response_score_quarantine(respuestas: DataFrame) -> DataFrame:
    """Answer rows whose score text is present but not a usable number, with a reason."""
    text = F.col("Respuesta")
    trimmed = F.trim(text)
    reason = F.when(F.lower(trimmed).isin(*NON_FINITE_WORDS), F.lit("non_finite")).otherwise(F.lit("not_a_number"))
    bad = text.isNotNull() & (text != F.lit("")) & to_number(text).isNull()
    return respuestas.filter(bad).select(
        "row_seq", "N_Cliente", "ID_Encuesta", "ID_Pregunta", "Respuesta", reason.alias("reason"))


def _orphans(facts: DataFrame, fact_col: str, target: DataFrame, target_col: str, label: str) -> DataFrame:
    # Facts are first counted per reference value (combined map-side), so a
    # hot key reaches the join as a single row.
    per_value = facts.groupBy(F.col(fact_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.filter(F.col(target_col).isNotNull()).groupBy(F.col(target_col).alias("_v")) \
        .agg(F.lit(True).alias("_known"))
    joined = per_value.join(keys, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("n_null"),
        F.sum(F.when(orphan, F.col("_n")).otherwise(F.lit(0))).alias("n_orphan"),
        count_where(orphan).alias("n_orphan_keys"),
    ).select(F.lit(label).alias("reference"),
             *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
               for c in ("n_rows", "n_null", "n_orphan", "n_orphan_keys")])


def orphan_references(tables) -> DataFrame:
    """Rows per reference whose key is null or matches nothing in the target table."""
    c, i, e, p, r = tables.clientes, tables.interacciones, tables.encuestas, tables.preguntas, tables.respuestas
    parts = [
        _orphans(i, "N_Cliente", c, "N_Cliente", "interacciones.N_Cliente"),
        _orphans(e, "N_Cliente", c, "N_Cliente", "encuestas.N_Cliente"),
        _orphans(r, "N_Cliente", c, "N_Cliente", "respuestas.N_Cliente"),
        _orphans(r, "ID_Encuesta", e, "ID_Encuesta", "respuestas.ID_Encuesta"),
        _orphans(r, "ID_Pregunta", p, "ID_Pregunta", "respuestas.ID_Pregunta"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _versions(df: DataFrame, key: str, last_cols: list[str]) -> DataFrame:
    """Per key with two or more rows: row count, distinct versions (all columns
    but row_seq, null equal to null), first and last row_seq and last-row values."""
    content = [c for c in df.columns if c != "row_seq"]
    per_version = df.filter(F.col(key).isNotNull()).groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_seq").alias("_first"), F.max("row_seq").alias("_last"))
    last = F.struct(*[F.col(c) for c in last_cols])
    return (per_version.groupBy(key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_row_seq"), F.max("_last").alias("last_row_seq"),
        F.max_by(last, "_last").alias("_lastv"))
        .filter(F.col("n_rows") >= 2))


def duplicate_customer_keys(clientes_raw: DataFrame) -> DataFrame:
    v = _versions(clientes_raw, "N_Cliente", ["Estado_Cliente"])
    return v.select("N_Cliente", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"),
                    "first_row_seq", "last_row_seq", F.col("_lastv.Estado_Cliente").alias("last_status"))


def duplicate_survey_ids(encuestas_raw: DataFrame) -> DataFrame:
    v = _versions(encuestas_raw, "ID_Encuesta", ["Etapa", "Estado"])
    return v.select("ID_Encuesta", "n_rows", "n_versions", "first_row_seq", "last_row_seq",
                    F.col("_lastv.Etapa").alias("last_etapa"), F.col("_lastv.Estado").alias("last_estado"))


def duplicate_response_rows(respuestas_raw: DataFrame) -> DataFrame:
    """Groups of answer rows equal in every column but row_seq."""
    content = ["N_Cliente", "ID_Encuesta", "ID_Pregunta", "Respuesta", "Marca_Temporal"]
    return (respuestas_raw.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_seq").alias("first_row_seq"))
            .filter(F.col("n_rows") >= 2)
            .select("first_row_seq", *content, "n_rows"))


def score_range_audit(responses: DataFrame) -> DataFrame:
    """Per metric: rows, missing, unusable, below/above the scale and fractional in-scale scores."""
    rows = responses.filter(F.col("Tipo_Metrica").isin(*config.METRICS))
    metric = F.col("Tipo_Metrica")
    lo = F.when(metric == config.NPS, F.lit(config.SCORE_SCALES[config.NPS][0])) \
        .otherwise(F.lit(config.SCORE_SCALES[config.CSAT][0]))
    hi = F.when(metric == config.NPS, F.lit(config.SCORE_SCALES[config.NPS][1])) \
        .otherwise(F.lit(config.SCORE_SCALES[config.CSAT][1]))
    s = F.col("Score")
    present = F.col("Respuesta").isNotNull() & (F.col("Respuesta") != F.lit(""))
    return rows.groupBy(metric.alias("metric")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(~present).alias("n_missing"),
        count_where(present & s.isNull()).alias("n_unusable"),
        count_where(s < lo).alias("n_below"),
        count_where(s > hi).alias("n_above"),
        count_where((s >= lo) & (s <= hi) & (s != F.floor(s))).alias("n_fractional"))


def column_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, exact blanks and exact distinct non-null values.

    Each table is unpivoted to (column, value-as-text) once; counts come from
    a two-level aggregate, so no column's values meet in one task.
    """
    parts = []
    for name, df in raw_tables.items():
        cols = df.columns
        # Text of a time depends on the session's time zone, its microseconds don't.
        values = {f.name: F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                  for f in df.schema.fields}
        is_text = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema.fields}
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                     values[c].cast("string").alias("value"),
                     (F.col(c) == F.lit("")).alias("blank") if is_text[c] else F.lit(False).alias("blank"))
            for i, c in enumerate(cols)]))
        long = df.select(cells.alias("c")).select("c.*")
        per_value = long.groupBy("column_name", "pos", "value").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.col("blank").cast("int")).alias("blank"))
        prof = per_value.groupBy("column_name", "pos").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_null"),
            F.sum(F.when(F.col("blank") == 1, F.col("n")).otherwise(F.lit(0))).alias("n_blank"),
            count_where(F.col("value").isNotNull()).alias("n_distinct"))
        parts.append(prof.select(F.lit(name).alias("table_name"), "column_name", "pos",
                                 *[F.col(c).cast("long").alias(c)
                                   for c in ("n_rows", "n_null", "n_blank", "n_distinct")]))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "pos").drop("pos")

