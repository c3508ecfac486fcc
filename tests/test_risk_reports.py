"""Tier cutoffs and rules, global ranking and tier reports on hand-made scores."""

import pytest
from pyspark.sql import functions as F

from retentio import config
from retentio.operators import reports, risk
from retentio.operators.ordering import global_rank


def scored(spark, ps, segments=None):
    rows = [(i + 1, 100 + i, int(i % 3 == 0), float(p), round(p * 100, 1),
             (segments or ["PYME"] * len(ps))[i]) for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "row_seq bigint, N_Cliente bigint, Churn int, p double, "
                                       "Prob_Churn double, Segmento string")


def test_cutoffs_and_tiers(spark):
    df = scored(spark, [i / 10 for i in range(1, 11)])
    cut = risk.risk_cutoffs(df)
    assert (cut["p50"], cut["p75"], cut["p90"]) == pytest.approx((0.55, 0.775, 0.91))
    tiers = risk.with_tiers(df, cut).groupBy("Nivel_Riesgo").count().collect()
    assert {r[0]: r[1] for r in tiers} == {"BAJO": 5, "MEDIO": 2, "ALTO": 2, "CRÍTICO": 1}


def test_equal_scores_are_all_critical(spark):
    df = scored(spark, [0.3] * 6)
    tiered = risk.with_tiers(df, risk.risk_cutoffs(df))
    assert {r[0] for r in tiered.select("Nivel_Riesgo").collect()} == {"CRÍTICO"}
    summary = reports.tier_summary(tiered).collect()
    assert [r["Nivel_Riesgo"] for r in summary] == list(config.TIERS)
    assert [r["n_customers"] for r in summary] == [6, 0, 0, 0]
    assert [r["churn_pct"] for r in summary][1:] == [0.0, 0.0, 0.0]
    actions = {r["Nivel_Riesgo"]: r["Accion_Corta"] for r in summary}
    assert actions["CRÍTICO"] == "Contacto inmediato"


def test_global_rank_matches_sorting(spark):
    import random
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1.5, 2.5, 3.5, None]), rnd.choice([None, 7, 3, 9])) for i in range(400)]
    df = spark.createDataFrame(rows, "row_seq bigint, a double, b bigint").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("row_seq").asc()]
    ranked = {r["row_seq"]: r["rank"] for r in global_rank(df, order, "rank").collect()}

    def key(r):
        a = r[1]
        return (a is not None, a if a is not None else 0.0)
    want = sorted(rows, key=lambda r: (r[0],))
    want = sorted(want, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0))
    want = sorted(want, key=key, reverse=True)
    # desc puts nulls last: move rows with a null first key to the end
    want = [r for r in want if r[1] is not None] + [r for r in want if r[1] is None]
    assert [ranked[r[0]] for r in want] == list(range(1, 401))


def test_segment_filter_and_search(spark):
    df = scored(spark, [0.9, 0.8, 0.7], segments=["PYME", "CORP", None])
    tiered = risk.with_tiers(df, risk.risk_cutoffs(df))
    assert reports.churn_by_segment(tiered, "CORP").count() == 1
    assert reports.churn_by_segment(tiered).count() == 2
    names = spark.createDataFrame([("ÑANDÚ SA",), ("Nandu",), (None,)], "Razon_Social string")
    hits = reports.alert_name_search(names, "ñandú").collect()
    assert [r[0] for r in hits] == ["ÑANDÚ SA"]
    assert reports.alert_name_search(names, "").count() == 3


def test_histogram_edges(spark):
    df = scored(spark, [0.0, 0.025, 0.024, 1.0, 0.5])
    tiered = risk.with_tiers(df, risk.risk_cutoffs(df))
    bins = {r["bin"]: r["n"] for r in reports.risk_histogram(tiered).groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    assert bins == {1: 2, 2: 1, 21: 1, 40: 1}


def test_top_alerts_labels_and_cut(spark):
    rows = [(i, f"Empresa {i}", "PYME", 90.0 - i, 3.0, 2.0, "CRÍTICO", "Contacto inmediato", i + 1)
            for i in range(12)]
    alerts = spark.createDataFrame(rows, "row_seq bigint, Razon_Social string, Segmento string, "
                                         "Prob_Churn double, NPS_Minimo double, CSAT_Minimo double, "
                                         "Nivel_Riesgo string, Accion_Corta string, rank int")
    top = reports.top_alerts(alerts, "empresa 1")
    assert top.columns == ["Empresa", "Segmento", "Prob. Churn", "NPS Mín.", "CSAT Mín.", "Riesgo", "Acción", "rank"]
    assert [r["Empresa"] for r in top.collect()] == ["Empresa 1", "Empresa 10", "Empresa 11"]
    assert reports.top_alerts(alerts).count() == 8


def test_literal_search_reads_no_signs_as_patterns(spark):
    names = ["Sol (Norte)", "sol norte", r"A\\E+B", None, "S.A."]
    table = spark.createDataFrame([(n,) for n in names], "Razon_Social string")
    for text, want in (("(NORTE)", ["Sol (Norte)"]), (r"\\e+b", [r"A\\E+B"]), ("s.a.", ["S.A."]), ("[", []), ("", names)):
        assert [r[0] for r in reports.alert_name_search(table, text, literal=True).collect()] == want
    assert reports.alert_name_search(table, r"sol \W?norte").count() == 2
