"""How well the churn model predicts customers it was not trained on, and how its verdicts move over time."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import config
from retentio.operators import evaluation, features, model
from retentio.operators.responses import responses_conformed
from retentio.plans.saved_model import MODEL_TABLES, SavedModel, model_tables, restore
from retentio.plans.scoring import run_for
from retentio.session import scratch_dir

FOLDS = 5
AS_OF = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)


def fold_models(rows: DataFrame, folds: list[int], steps: dict[int, int] | None = None) -> list[SavedModel]:
    """For each fold, the model learned from the rows of all other folds (column `fold`)."""
    # The folds' models differ little, so each fit starts from the one before.
    models, ways = [], []
    for fold in folds:
        others = rows.filter(F.col("fold") != fold)
        medians = features.feature_medians(others)
        learned = features.model_features(features.fill_with_medians(others, medians))
        stats = model.standardization_stats(learned)
        weights = model.fit_fixed_step(model.model_input_matrix(learned, stats), steps=steps, ways=ways)
        models.append(SavedModel(weights, stats, medians, {}))
    return models


def in_folds(unfilled: DataFrame, folds: int) -> tuple[DataFrame, dict[int, int], list[int]]:
    """The rows with their fold, the rows in each, and the folds that have rows on both sides.

    A customer's fold is the remainder of the key (of its checksum, if the key is text), so all rows of a customer
    share one; rows without a key are in fold 0.
    """
    key = F.crc32("N_Cliente") if dict(unfilled.dtypes)["N_Cliente"] == "string" else F.col("N_Cliente")
    rows = unfilled.withColumn("fold", F.coalesce(F.pmod(key, F.lit(folds)), F.lit(0)).cast("int"))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    return rows, sizes, sorted(f for f, n in sizes.items() if n < sum(sizes.values()))


def scored_by(rows: DataFrame, learned: SavedModel) -> DataFrame:
    """fold, Churn and p of rows, by a model learned elsewhere."""
    p = model.probability(model.standardized_terms(learned.stats), learned.weights)
    return features.fill_with_medians(rows, learned.medians).select("fold", "Churn", p.alias("p"))


def cross_validation(unfilled: DataFrame, folds: int = FOLDS, steps: dict[int, int] | None = None) -> DataFrame:
    """Quality per fold of customers, each fold scored by a model that has not seen it."""
    rows, sizes, listed = in_folds(unfilled, folds)
    total, out = sum(sizes.values()), []
    for f, learned in zip(listed, fold_models(rows, listed, steps)):
        scored = scored_by(rows, learned)
        best_t = evaluation.best_threshold(scored.filter(F.col("fold") != f))
        m = evaluation.metrics_at(scored.filter(F.col("fold") == f), best_t)
        out.append((f, total - sizes[f], sizes[f], *[m[c] for c in ("auc", "acc", "prec", "rec", "f1", "tp", "fp", "tn", "fn", "best_t")]))
    return unfilled.sparkSession.createDataFrame(out, f"fold int, n_train bigint, n_test bigint, {evaluation.METRICS_SCHEMA}")


def calibration(unfilled: DataFrame, folds: int = FOLDS, bands: int = 10, steps: dict[int, int] | None = None) -> DataFrame:
    """Predicted and observed churn by band of probability, every customer scored by a model that has not seen them."""
    rows, _, listed = in_folds(unfilled, folds)
    band = sum(((F.col("p") >= k / bands).cast("int") for k in range(1, bands)), F.lit(1))
    scored = [scored_by(rows.filter(F.col("fold") == f), learned) for f, learned in zip(listed, fold_models(rows, listed, steps))]
    every = reduce(DataFrame.union, scored, unfilled.sparkSession.createDataFrame([], "fold int, Churn int, p double"))
    return every.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Churn").alias("n_churned"), (F.avg("p") * 100.0).alias("predicted"), (F.avg("Churn") * 100.0).alias("observed"))


def churn_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample quality of the churn ensemble over five folds of customers."""
    return cross_validation(run_for(spark, root).unfilled)


def churn_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers given some probability of churning churn that often."""
    return calibration(run_for(spark, root).unfilled)


def risk_tier_changes(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Customers' risk tier now and as of an earlier time, both by the saved model.

    The earlier features leave out interactions, surveys and answers from
    `as_of` on; rows without a time stay.
    """
    run = run_for(spark, root)
    saved = scratch_dir(spark, "churn-model")
    tables = model_tables(run)
    for name in MODEL_TABLES:
        tables[name].write.parquet(f"{saved}/{name}")
    learned = restore(lambda name: spark.read.parquet(f"{saved}/{name}"))

    def until(sheet: DataFrame) -> DataFrame:
        if "Marca_Temporal" not in sheet.columns:
            return sheet
        at = F.col("Marca_Temporal")
        return sheet.filter(at.isNull() | (at < F.lit(as_of)))

    t = run.tables
    earlier = t.replace(interacciones=until(t.interacciones), encuestas=until(t.encuestas), respuestas=until(t.respuestas))
    before = learned.score(features.unfilled_features(earlier, responses_conformed(earlier))).select(
        "row_seq", F.col("Prob_Churn").alias("prob_before"), F.col("Nivel_Riesgo").alias("tier_before"))
    now = run.scored.select("row_seq", "N_Cliente", "Razon_Social",
                            F.col("Prob_Churn").alias("prob_now"), F.col("Nivel_Riesgo").alias("tier_now"))
    highest_first = F.array(*[F.lit(t) for t in config.TIERS])
    place_now, place_before = (F.array_position(highest_first, F.col(c)) for c in ("tier_now", "tier_before"))
    movement = F.when(place_now < place_before, "up").when(place_now > place_before, "down").otherwise("same")
    return now.join(before, "row_seq").select("row_seq", "N_Cliente", "Razon_Social", "prob_before", "tier_before",
                                              "prob_now", "tier_now", movement.alias("movement"))
