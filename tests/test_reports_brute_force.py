"""Reports over the scored table against pandas computations on the same rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from retentio import config
from retentio.plans import jobs

TIERS = list(config.TIERS)


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return jobs.churn_scores(spark, sf0001).toPandas()


def frame(df):
    return df.toPandas()


def close(a, b):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b is None or (isinstance(b, float) and np.isnan(b))
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_alert_list_rank(spark, sf0001, scored):
    got = frame(jobs.alert_list(spark, sf0001)).sort_values("rank")
    want = scored[scored.Nivel_Riesgo.isin(config.ALERT_TIERS)].copy()
    want["nk"] = want.N_Cliente.isna()
    want = want.sort_values(["Prob_Churn", "nk", "N_Cliente", "row_seq"], ascending=[False, True, True, True])
    assert list(got.row_seq) == list(want.row_seq)
    assert list(got["rank"]) == list(range(1, len(want) + 1))


def test_tier_reports(spark, sf0001, scored):
    summary = frame(jobs.tier_summary(spark, sf0001))
    assert list(summary.Nivel_Riesgo) == TIERS
    for _, r in summary.iterrows():
        part = scored[scored.Nivel_Riesgo == r.Nivel_Riesgo]
        assert r.n_customers == len(part)
        assert close(r.churn_pct, part.Churn.mean() * 100 if len(part) else 0.0)
    dist = frame(jobs.tier_distribution(spark, sf0001)).set_index("Nivel_Riesgo")
    counts = scored.Nivel_Riesgo.value_counts()
    for tier, n in counts.items():
        assert dist.loc[tier, "n"] == n and close(dist.loc[tier, "share"], n / len(scored))
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [dist.loc[t, "rank"] for t, _ in order] == list(range(1, len(order) + 1))


def test_portfolio_figures(spark, sf0001, scored):
    rate = frame(jobs.churn_rate(spark, sf0001)).iloc[0]
    assert close(rate.churn_rate, scored.Churn.mean() * 100) and rate.n_rows == len(scored)
    counts = frame(jobs.portfolio_counts(spark, sf0001)).iloc[0]
    alerts = scored.Nivel_Riesgo.isin(config.ALERT_TIERS).sum()
    assert (counts.n_customers, counts.n_alerts, counts.n_listed) == (len(scored), alerts, alerts)
    low = frame(jobs.low_csat_share(spark, sf0001)).iloc[0]
    assert close(low.pct, (scored.CSAT_Minimo < 2.5).mean() * 100)


@pytest.mark.parametrize("segment", ["Todos", "PYME", "CORP"])
def test_filtered_reports(spark, sf0001, scored, segment):
    kept = scored if segment == "Todos" else scored[scored.Segmento == segment]
    nps = frame(jobs.journey_nps(spark, sf0001, segment)).set_index("stage")
    csat = frame(jobs.journey_csat(spark, sf0001, segment)).set_index("stage")
    for s, sfx in (("Comercialización", "Come"), ("Implementación", "Impl"), ("Incidente", "Inci")):
        assert close(nps.loc[s, "value"], kept[f"NPS_{sfx}"].mean())
        assert close(csat.loc[s, "value"], kept[f"CSAT_{sfx}"].mean() * 20)
    hist = frame(jobs.risk_histogram(spark, sf0001, segment))
    bins = np.minimum(np.floor(kept.Prob_Churn / 2.5) + 1, 40).astype(int)
    want = pd.DataFrame({"bin": bins, "t": kept.Nivel_Riesgo}).value_counts()
    got = hist.set_index(["bin", "Nivel_Riesgo"])["n"]
    assert len(got) == len(want) and all(got.loc[k] == v for k, v in want.items())
    seg = frame(jobs.churn_by_segment(spark, sf0001, segment)).set_index("Segmento")
    groups = kept[kept.Segmento.notna()].groupby("Segmento")
    assert len(seg) == groups.ngroups
    for name, g in groups:
        assert close(seg.loc[name, "churn_pct"], g.Churn.mean() * 100)


def test_cross_tables(spark, sf0001, scored):
    m = frame(jobs.segment_tier_matrix(spark, sf0001))
    g = scored.groupby([scored.Segmento.fillna("<null>"), "Nivel_Riesgo"])
    assert len(m) == g.ngroups
    for _, r in m.iterrows():
        part = g.get_group(("<null>" if r.Segmento is None else r.Segmento, r.Nivel_Riesgo))
        assert r.n == len(part) and close(r.mean_prob, part.Prob_Churn.mean())
    ind = frame(jobs.industry_churn_report(spark, sf0001))
    assert ind.n.sum() == len(scored)
    assert ind.n_alerts.sum() == scored.Nivel_Riesgo.isin(config.ALERT_TIERS).sum()


def test_top_customers_and_exports(spark, sf0001, scored):
    top = frame(jobs.top_customers(spark, sf0001)).sort_values("pos")
    pool = scored[scored.Nivel_Riesgo.isin(config.ALERT_TIERS)].copy()
    pool["nk"] = pool.N_Cliente.isna()
    want = pool.sort_values(["Prob_Churn", "nk", "N_Cliente", "row_seq"], ascending=[False, True, True, True]).head(100)
    assert list(top.row_seq) == list(want.row_seq)
    exported = frame(jobs.alert_csv_export(spark, sf0001))
    alerts = frame(jobs.alert_list(spark, sf0001)).drop(columns=["rank"])
    a = exported.sort_values("row_seq").reset_index(drop=True)
    b = alerts.sort_values("row_seq").reset_index(drop=True)[list(a.columns)]
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    everyone = frame(jobs.customer_csv_export(spark, sf0001, tiers=[]))
    assert len(everyone) == len(scored)


def test_digest_and_headline(spark, sf0001, scored):
    ts = dt.datetime(2027, 1, 9, 7, 30, 5)
    d = frame(jobs.alert_digest(spark, sf0001, ts)).iloc[0]
    m = frame(jobs.churn_model_metrics(spark, sf0001)).iloc[0]
    assert d.run_date == "09/01/2027"
    assert d.n_critico == (scored.Nivel_Riesgo == "CRÍTICO").sum()
    assert close(d.auc, m.auc) and close(d.rec, m.rec)
    h = frame(jobs.portfolio_headline(spark, sf0001, ts)).iloc[0]
    assert h.customers == f"{len(scored):,}"
    assert h.churn_rate == f"{scored.Churn.mean() * 100:.1f}%"
    assert h.auc == f"{m.auc:.3f}" and h.recall == f"{m.rec:.1%}" and h.sync_time == "07:30:05"
