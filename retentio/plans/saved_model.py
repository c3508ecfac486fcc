"""The fitted churn model as tables: weights, scaling values, medians and tier cutoffs.

A model saved with its run scores other customers, or the same customers at
another time, without being fitted again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import pct1
from retentio.operators import features, model, risk

CUTOFFS_SCHEMA = "p50 double, p75 double, p90 double, n_rows bigint"
MODEL_TABLES = ("weights", "scaling", "medians", "cutoffs")


class SavedModel(NamedTuple):
    weights: np.ndarray
    stats: list[tuple[str, int, float, float]]
    medians: dict[str, tuple[float | None, int]]
    cutoffs: dict

    def score(self, unfilled: DataFrame) -> DataFrame:
        """Feature rows with gaps filled, p, Prob_Churn, tier and actions."""
        filled = features.fill_with_medians(unfilled, self.medians)
        scored = filled.withColumn("p", model.probability(model.standardized_terms(self.stats), self.weights))
        return risk.with_tiers(scored.withColumn("Prob_Churn", pct1(F.col("p"))), self.cutoffs)


def cutoffs_frame(spark, cutoffs: dict) -> DataFrame:
    return spark.createDataFrame([(cutoffs["p50"], cutoffs["p75"], cutoffs["p90"], cutoffs["n_rows"])], CUTOFFS_SCHEMA)


def model_tables(run) -> dict[str, DataFrame]:
    """The model of a scoring run, one small table for each of MODEL_TABLES."""
    return {
        "weights": run.weights_frame(),
        "scaling": model.stats_frame(run.spark, run.stats),
        "medians": features.medians_frame(run.spark, run.medians),
        "cutoffs": cutoffs_frame(run.spark, run.cutoffs),
    }


def restore(read: Callable[[str], DataFrame]) -> SavedModel:
    """The model from its tables; `read` returns the table of a name in MODEL_TABLES."""
    weights = np.zeros((len(config.MEMBERS), model.N_TERMS))
    members = [m.member for m in config.MEMBERS]
    for r in read("weights").collect():
        weights[members.index(r.member), r.position] = r.weight
    stats = sorted((tuple(r) for r in read("scaling").collect()), key=lambda r: r[1])
    medians = {r.feature: (r.median, r.n_values) for r in read("medians").collect()}
    return SavedModel(weights, stats, medians, read("cutoffs").first().asDict())
