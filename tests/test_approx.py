"""Sketch-based variants stay within their stated error against exact brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio import config
from retentio.operators import features, reports, risk
from retentio.operators.responses import responses_conformed
from retentio.sources import tables as src


def within_rank(values, v, q, eps):
    values = np.asarray(values)
    n = len(values)
    below = int((values < v).sum())
    at_most = int((values <= v).sum())
    return below <= math.ceil((q + eps) * n) and at_most >= math.floor((q - eps) * n)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return src.load_tables(spark, odd)


def test_approx_medians_rank_error(spark, tables):
    unfilled = features.unfilled_features(tables)
    approx = features.feature_medians(unfilled, exact=False)
    cols = list(config.FILLED_COLUMNS)
    data = unfilled.select(*cols).toPandas()
    for c in cols:
        values = data[c].dropna().to_numpy()
        m, n = approx[c]
        assert n == len(values)
        if n:
            assert within_rank(values, m, 0.5, 0.001), c


def test_approx_cutoffs_rank_error(spark):
    rng = np.random.default_rng(2)
    p = rng.beta(2, 5, size=3000)
    df = spark.createDataFrame([(float(x),) for x in p], "p double")
    c = risk.risk_cutoffs(df, exact=False)
    assert c["n_rows"] == 3000
    for q, key in ((0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        assert within_rank(p, c[key], q, 0.001)


def test_approx_respondents_within_five_percent(spark, tables):
    resp = responses_conformed(tables)
    got = {(r["Etapa"], r["metric"]): r["n_customers"]
           for r in reports.approx_respondents_by_stage(resp).collect()}
    exact = (resp.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin("NPS", "CSAT")
                         & F.col("N_Cliente").isNotNull())
             .groupBy("Etapa", "Tipo_Metrica").agg(F.countDistinct("N_Cliente").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["Etapa"], r["Tipo_Metrica"])]
        if r["n"] < 100:
            assert g == r["n"]
        assert abs(g - r["n"]) <= 0.05 * r["n"]


def test_approx_quartiles_rank_error(spark, tables):
    resp = responses_conformed(tables)
    got = reports.approx_score_quantiles(resp).collect()
    data = (resp.filter(F.col("pre_churn") & F.col("Tipo_Metrica").isin("NPS", "CSAT") & F.col("Score").isNotNull())
            .select("Etapa", "Tipo_Metrica", "Score").toPandas())
    for r in got:
        values = np.sort(data[(data.Etapa == r["Etapa"]) & (data.Tipo_Metrica == r["metric"])].Score.to_numpy())
        assert r["n_scores"] == len(values)
        n = len(values)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = np.searchsorted(values, r[key], side="left")
            hi = np.searchsorted(values, r[key], side="right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r, key)
