"""Evaluation sample sizes, threshold choice, confusion counts and AUC on hand-made cases."""

import pytest

from retentio.operators import evaluation


def scored(spark, pairs):
    rows = [(i + 1, 100 + i, int(y), float(p)) for i, (p, y) in enumerate(pairs)]
    return spark.createDataFrame(rows, "row_seq bigint, N_Cliente bigint, Churn int, p double")


def test_sample_takes_a_quarter_of_each_class(spark):
    pairs = [(0.5, 1)] * 5 + [(0.5, 0)] * 10
    sample = evaluation.evaluation_sample(scored(spark, pairs))
    counts = {r["Churn"]: r["count"] for r in sample.groupBy("Churn").count().collect()}
    assert counts == {1: 2, 0: 3}
    again = evaluation.evaluation_sample(scored(spark, pairs))
    assert sorted(r[0] for r in sample.select("row_seq").collect()) == \
        sorted(r[0] for r in again.select("row_seq").collect())


def test_sample_sizes_on_larger_classes(spark):
    pairs = [(0.3, 1)] * 37 + [(0.2, 0)] * 101
    sample = evaluation.evaluation_sample(scored(spark, pairs))
    counts = {r["Churn"]: r["count"] for r in sample.groupBy("Churn").count().collect()}
    assert counts == {1: 37 - int(0.75 * 37), 0: 101 - int(0.75 * 101)}
    assert sample.select("row_seq").distinct().count() == sample.count()


def test_best_threshold_confusion_and_auc(spark):
    sample = scored(spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)])
    m = evaluation.model_metrics(sample)
    assert m["best_t"] == pytest.approx(20 / 199)
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (2, 1, 1, 0)
    assert m["f1"] == pytest.approx(0.8)
    assert m["auc"] == pytest.approx(0.75)


def test_no_positives(spark):
    sample = scored(spark, [(0.1, 0), (0.4, 0), (0.9, 0)])
    m = evaluation.model_metrics(sample)
    assert m["best_t"] == 0.5
    assert m["f1"] == 0
    assert m["auc"] == 0


def test_sweep_laws(spark):
    pairs = [(i / 97, i % 3 == 0) for i in range(98)]
    sweep = evaluation.threshold_sweep(scored(spark, pairs)).orderBy("j").collect()
    assert len(sweep) == 200
    assert sweep[0]["t"] == 0.0 and sweep[-1]["t"] == 1.0
    for a, b in zip(sweep, sweep[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]
    # Brute force: count p >= t directly.
    for r in sweep[::17]:
        assert r["tp"] == sum(1 for p, y in pairs if y and p >= r["t"])
        assert r["fp"] == sum(1 for p, y in pairs if not y and p >= r["t"])


def test_roc_order_and_bounds(spark):
    pairs = [(i / 50, i % 4 == 0) for i in range(51)]
    roc = evaluation.roc_curve(scored(spark, pairs)).orderBy("ord").collect()
    assert [r["ord"] for r in roc] == list(range(1, 101))
    pts = [(r["fpr"], r["tpr"]) for r in roc]
    assert pts == sorted(pts)
