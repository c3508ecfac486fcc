"""Cross-validated quality, calibration and tier changes against plain NumPy and their own laws."""

import datetime as dt

import numpy as np
import pytest

from retentio import config
from retentio.plans import validation
from retentio.plans.scoring import run_for


@pytest.fixture(scope="module")
def unfilled(spark, sf0001):
    return run_for(spark, sf0001).unfilled


def probabilities(learn, own):
    """The blended probabilities of own, a (features, churned) pair, learned step by step from the other pair."""
    middle = np.nan_to_num(np.nanmedian(learn[0], axis=0))
    x, z = (np.where(np.isnan(part[0]), middle, part[0]) for part in (learn, own))
    mean, sd = x.mean(axis=0), x.std(axis=0) + 1e-8
    x, z = (np.c_[np.ones(len(part)), (part - mean) / sd] for part in (x, z))
    blended = np.zeros(len(z))
    for m in config.MEMBERS:
        weight, w = 1 + learn[1] * m.double_positives, np.zeros(x.shape[1])
        for _ in range(m.steps):
            error = weight * (1 / (1 + np.exp(-x @ w)) - learn[1]) / weight.sum()
            w = w - m.step * (error @ x + 2 * m.l2 * np.append(0, w[1:]))
        blended += m.blend / (1 + np.exp(-z @ w))
    return blended


def test_folds_and_bands(spark, unfilled):
    rows = unfilled.select("N_Cliente", "Churn", *config.FEATURES).collect()
    x = np.array([[np.nan if r[c] is None else r[c] for c in config.FEATURES] for r in rows], float)
    y, fold = np.array([r.Churn for r in rows], float), np.array([(r.N_Cliente or 0) % 5 for r in rows])
    p = np.zeros(len(y))
    for f in range(5):
        p[fold == f] = probabilities((x[fold != f], y[fold != f]), (x[fold == f], y[fold == f]))

    quality = {r.fold: r for r in validation.cross_validation(unfilled).collect()}
    assert sorted(quality) == list(range(5))
    for f, r in quality.items():
        own, hit = fold == f, p >= r.best_t
        assert (r.n_train, r.n_test) == ((~own).sum(), own.sum())
        assert (r.tp, r.fp, r.tn, r.fn) == tuple((own & (hit == a) & (y == b)).sum() for a, b in ((1, 1), (1, 0), (0, 0), (0, 1)))

    bands = {r.band: r for r in validation.calibration(unfilled).collect()}
    band = np.minimum((p * 10).astype(int), 9) + 1
    assert sorted(bands) == sorted(set(band.tolist()))
    for k, r in bands.items():
        own = band == k
        assert (r.n, r.n_churned) == (own.sum(), y[own].sum())
        assert r.predicted == pytest.approx(100 * p[own].mean()) and r.observed == pytest.approx(100 * y[own].mean())


def test_no_tier_changes_without_later_rows(spark, sf0001):
    rows = validation.risk_tier_changes(spark, sf0001, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert rows and all(r.movement == "same" and r.prob_before == r.prob_now for r in rows)
    moved = {r.movement for r in validation.risk_tier_changes(spark, sf0001).collect()}
    assert moved <= {"up", "down", "same"}
