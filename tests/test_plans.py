"""Physical plans: no Python in the feature and scoring path, pruned scans,
and properties that must hold whatever the partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from retentio import config
from retentio.operators import features, model
from retentio.operators.joins import left_join
from retentio.operators.responses import responses_conformed
from retentio.sources import tables as src


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf0001):
    tables = src.load_tables(spark, sf0001)
    plan = plan_text(features.unfilled_features(tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    # Question text is never read; answers are read with only the needed columns.
    assert "Texto_Pregunta" not in plan


def test_answers_are_scanned_once_and_null_keys_spread(spark, sf0001):
    found = responses_conformed(src.load_tables(spark, sf0001))
    assert plan_text(found).count("respuestas.parquet") == 1
    left = spark.createDataFrame([(k, None if k % 2 else k, "x") for k in range(400)], "row_seq long, ID_Encuesta long, text string")
    # A survey whose key is the hash that a row without key is dealt out by.
    dealt = left.filter("row_seq = 1").select(F.xxhash64(*left.columns)).first()[0]
    right = spark.createDataFrame([(k, f"s{k}") for k in (0, 2, dealt)], "ID_Encuesta long, Etapa string")
    joined = left_join(left, right, "ID_Encuesta")
    assert joined.columns == ["row_seq", "ID_Encuesta", "text", "Etapa"]
    rows = joined.collect()
    assert {r.row_seq: r.Etapa for r in rows} == {k: f"s{k}" if k in (0, 2) else None for k in range(400)}


def test_scoring_expression_is_jvm_only(spark):
    df = spark.createDataFrame([(1, 0.5, 2.0)], "row_seq bigint, NPS_Promedio double, CSAT_Minimo double")
    stats = [(c, i + 1, 0.0, 1.0) for i, c in enumerate(config.FEATURES)]
    import numpy as np
    weights = np.full((3, len(config.FEATURES) + 1), 0.1)
    cols = {c: F.lit(0.0) for c in config.FEATURES if c not in df.columns}
    scored = df.withColumns(cols).withColumn("p", model.probability(model.standardized_terms(stats), weights))
    assert "Python" not in plan_text(scored)


def test_repartitioning_changes_nothing(spark, sf0001):
    tables = src.load_tables(spark, sf0001)
    shuffled = tables.replace(respuestas=tables.respuestas.repartition(7, "row_seq"),
                              interacciones=tables.interacciones.repartition(3),
                              clientes=tables.clientes.repartition(5))
    a = [r.asDict() for r in features.unfilled_features(tables).collect()]
    b = [r.asDict() for r in features.unfilled_features(shuffled).collect()]
    assert_same_rows(a, b, ["row_seq"], rel=1e-12)


def test_cancellation_answers_never_change_features(spark, sf0001):
    tables = src.load_tables(spark, sf0001)
    # Made-up answers, all in cancellation-stage surveys, for existing customers.
    extra_surveys = spark.createDataFrame(
        [(10_000_000 + i, 9_000_000 + i, None, "Baja", "Respondida", dt.datetime(2026, 1, 1))
         for i in range(5)],
        "row_seq bigint, ID_Encuesta bigint, N_Cliente bigint, Etapa string, Estado string, "
        "Marca_Temporal timestamp")
    keys = [r[0] for r in tables.clientes.select("N_Cliente").limit(5).collect()]
    extra_answers = spark.createDataFrame(
        [(20_000_000 + i, keys[i], 9_000_000 + i, 1, "0", dt.datetime(2026, 1, 2)) for i in range(5)],
        "row_seq bigint, N_Cliente bigint, ID_Encuesta bigint, ID_Pregunta bigint, Respuesta string, "
        "Marca_Temporal timestamp")
    more = tables.replace(
        encuestas=tables.encuestas.unionByName(extra_surveys.select(*tables.encuestas.columns)),
        respuestas=tables.respuestas.unionByName(extra_answers.select(*tables.respuestas.columns)))
    a = features.unfilled_features(tables).drop("Tasa_Respuesta")
    b = features.unfilled_features(more).drop("Tasa_Respuesta")
    assert_same_rows([r.asDict() for r in a.collect()], [r.asDict() for r in b.collect()], ["row_seq"])
    assert responses_conformed(more).filter(F.col("row_seq") >= 20_000_000).filter("pre_churn").count() == 0


def test_run_stops_without_csat_answers(spark, sf0001):
    import pytest
    from retentio.operators.responses import DerivationError
    from retentio.plans.scoring import ChurnRun
    tables = src.load_tables(spark, sf0001)
    # Every survey moved to the cancellation stage: no pre-churn answers remain.
    cancelled = tables.replace(encuestas=tables.encuestas.withColumn("Etapa", F.lit("Baja")))
    with pytest.raises(DerivationError):
        ChurnRun(spark, cancelled).features
    no_csat = tables.replace(preguntas=tables.preguntas.filter(F.col("Tipo_Metrica") != "CSAT"))
    with pytest.raises(DerivationError):
        ChurnRun(spark, no_csat).features
