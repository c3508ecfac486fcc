"""In-sample model evaluation: stratified sample, threshold sweep, ROC, metrics.

The sample takes, from each churn class of n rows, exactly n − ⌊0.75·n⌋ rows:
those with the smallest seeded hash of row_seq. The cut point is found with
the exact order-statistics operator, so no class is ever gathered into one
task. Threshold sweeps bucket each sampled row by the highest grid threshold
its probability reaches, count per bucket and class, and take cumulative sums
over the few grid rows — no cross join with the grid.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import count_where, guarded_ratio
from retentio.operators.quantiles import column_stats, order_statistics

_HASH_BITS = 52


def sample_key(seed: int) -> F.Column:
    """A uniform value in [0, 1) from md5('<seed>:<row_seq>'), exact in a double."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_seq").cast("string")))
    top = F.conv(F.substring(digest, 1, _HASH_BITS // 4), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(2 ** _HASH_BITS))


def evaluation_sample(scored: DataFrame, seed: int = config.EVAL_SEED,
                      train_share: float = config.EVAL_TRAIN_SHARE) -> DataFrame:
    """row_seq, N_Cliente, Churn, p of the sampled rows."""
    keyed = scored.select("row_seq", "N_Cliente", "Churn", "p", sample_key(seed).alias("_u"))
    by_class = keyed.select(*[F.when(F.col("Churn") == c, F.col("_u")).alias(f"u{c}") for c in (0, 1)])
    stats = column_stats(by_class, ["u0", "u1"])
    requests, take = {}, {}
    for c in (0, 1):
        n = stats[f"u{c}"][0]
        take[c] = n - math.floor(train_share * n)
        if take[c] > 0:
            requests[f"u{c}"] = [take[c] - 1]
    cuts = order_statistics(by_class, requests, stats) if requests else {}
    conds = []
    for c in (0, 1):
        if take[c] <= 0:
            continue
        cut = cuts[(f"u{c}", take[c] - 1)]
        in_class = F.col("Churn") == c
        conds.append(in_class & (F.col("_u") < F.lit(cut)))
        # Rows sharing the cut value are rare (a 52-bit hash collision); the
        # lowest row_seq among them fill the remaining places.
        below = keyed.filter(in_class & (F.col("_u") < F.lit(cut))).count()
        ties = (keyed.filter(in_class & (F.col("_u") == F.lit(cut)))
                .orderBy("row_seq").limit(take[c] - below).select("row_seq").collect())
        conds.append(in_class & F.col("row_seq").isin([r["row_seq"] for r in ties]))
    if not conds:
        return keyed.limit(0).drop("_u")
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    return keyed.filter(keep).drop("_u")


def _grid_value(j: F.Column, points: int) -> F.Column:
    return j.cast("double") * F.lit(1.0 / (points - 1))


def _reached(sample: DataFrame, points: int) -> DataFrame:
    """Each sampled row with the highest grid index j whose threshold p reaches."""
    j0 = F.least(F.greatest(F.floor(F.col("p") * F.lit(points - 1)), F.lit(0)), F.lit(points - 1)).cast("int")
    up = F.when((j0 < points - 1) & (_grid_value(j0 + 1, points) <= F.col("p")), j0 + 1).otherwise(j0)
    fixed = F.when(_grid_value(up, points) > F.col("p"), up - 1).otherwise(up)
    return sample.select(fixed.alias("jmax"), "Churn")


def _cumulative_counts(spark, sample: DataFrame, points: int) -> DataFrame:
    """Per grid index j: rows predicted churn (p ≥ t_j) by class, and class totals."""
    counts = (_reached(sample, points).groupBy("jmax")
              .agg(count_where(F.col("Churn") == 1).alias("pos"),
                   count_where(F.col("Churn") != 1).alias("neg")))
    grid = spark.range(points).select(F.col("id").cast("int").alias("j"))
    joined = grid.join(counts, grid["j"] == counts["jmax"], "left").select(
        "j", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
    # The grid has a fixed, small number of rows, so this window is bounded.
    down = Window.orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return joined.select(
        "j", _grid_value(F.col("j"), points).alias("t"),
        F.sum("pos").over(down).alias("tp"), F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(everything).alias("n_pos"), F.sum("neg").over(everything).alias("n_neg"))


def threshold_sweep(sample: DataFrame, points: int = config.F1_GRID_POINTS) -> DataFrame:
    """Precision, recall and F1 at each of `points` evenly spaced thresholds."""
    cum = _cumulative_counts(sample.sparkSession, sample, points)
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("n_pos") - tp
    prec = guarded_ratio(tp, tp + fp, 1)
    rec = guarded_ratio(tp, tp + fn, 1)
    out = cum.select("j", "t", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                     fn.cast("long").alias("fn"), prec.alias("prec"), rec.alias("rec"))
    f1 = guarded_ratio(F.lit(2.0) * F.col("prec") * F.col("rec"), F.col("prec") + F.col("rec"),
                       config.F1_FLOOR)
    return out.withColumn("f1", f1)


def roc_curve(sample: DataFrame, points: int = config.ROC_GRID_POINTS) -> DataFrame:
    """(fpr, tpr) at each of `points` thresholds and its position in AUC order."""
    cum = _cumulative_counts(sample.sparkSession, sample, points)
    out = cum.select(
        "j", "t",
        guarded_ratio(F.col("fp"), F.col("n_neg"), 1).alias("fpr"),
        guarded_ratio(F.col("tp"), F.col("n_pos"), 1).alias("tpr"))
    order = Window.orderBy("fpr", "tpr", "j")
    return out.withColumn("ord", F.row_number().over(order))


def area_under_roc(roc: DataFrame) -> float:
    """Trapezoid area over the ROC points in their `ord` order, no end points added."""
    pts = roc.orderBy("ord").select("fpr", "tpr").collect()
    x = np.array([r["fpr"] for r in pts], dtype=np.float64)
    y = np.array([r["tpr"] for r in pts], dtype=np.float64)
    return float(np.sum(np.diff(x) * (y[1:] + y[:-1]) / 2.0)) if len(pts) > 1 else 0.0


def best_threshold(sample: DataFrame) -> float:
    """The lowest grid threshold with the highest F1, or the default where F1 is 0 everywhere."""
    best = threshold_sweep(sample).where("f1 > 0").orderBy(F.col("f1").desc(), "t").first()
    return best["t"] if best else config.DEFAULT_THRESHOLD


def model_metrics(sample: DataFrame) -> dict:
    """auc, acc, prec, rec, f1, tp, fp, tn, fn and best_t on the sample."""
    return metrics_at(sample, best_threshold(sample))


def metrics_at(sample: DataFrame, best_t: float) -> dict:
    """The same figures with a threshold chosen elsewhere."""
    cls = F.col("Churn") == 1
    pred = F.col("p") >= F.lit(best_t)
    row = sample.agg(
        count_where(pred & cls).alias("tp"), count_where(pred & ~cls).alias("fp"),
        count_where(~pred & ~cls).alias("tn"), count_where(~pred & cls).alias("fn"),
        F.count(F.lit(1)).alias("n")).first()
    tp, fp, tn, fn, n = row["tp"], row["fp"], row["tn"], row["fn"], row["n"]
    roc = roc_curve(sample)
    has_both = (tp + fn) > 0 and (fp + tn) > 0
    auc = area_under_roc(roc) if has_both else 0.0
    prec = tp / max(tp + fp, 1)
    rec = tp / max(tp + fn, 1)
    f1 = 2 * prec * rec / max(prec + rec, config.F1_FLOOR)
    return {"auc": float(auc), "acc": (tp + tn) / n if n else 0.0, "prec": float(prec),
            "rec": float(rec), "f1": float(f1), "tp": tp, "fp": fp, "tn": tn, "fn": fn,
            "best_t": float(best_t)}


METRICS_SCHEMA = ("auc double, acc double, prec double, rec double, f1 double, tp bigint, "
                  "fp bigint, tn bigint, fn bigint, best_t double")


def metrics_frame(spark, m: dict) -> DataFrame:
    return spark.createDataFrame([(m["auc"], m["acc"], m["prec"], m["rec"], m["f1"], m["tp"], m["fp"],
                                   m["tn"], m["fn"], m["best_t"])], METRICS_SCHEMA)
