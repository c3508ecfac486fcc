"""One scoring run over a snapshot of the five source tables.

    load + check → conform → answers resolved → profiles → feature table
    → medians → model input → standardise → fit → score → cutoffs → tiers
    → evaluation sample → metrics

Table-wide values (medians, moments, weights, cutoffs) are computed once and
enter later steps as literals; the large intermediate tables (features,
design matrix, scored customers) are materialised once and shared by every
report. A run is cached per Spark session, source root, format and solver, so
reports over the same snapshot reuse one fit.
"""

from __future__ import annotations

import threading
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import pct1
from retentio.operators import evaluation, features, model, profiles, risk
from retentio.operators.responses import responses_conformed
from retentio.session import materialize, scratch_dir
from retentio.sources.tables import (SourceTables, load_tables, require_tables, source_format, source_report,
                                      source_snapshot)

SOLVERS = ("fixed_step", "converged")


class ChurnRun:
    """Lazily computed results of one run; every property is computed once."""

    def __init__(self, spark: SparkSession, tables: SourceTables, solver: str = "fixed_step",
                 exact_quantiles: bool = True, steps: dict[int, int] | None = None):
        if solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}")
        self.spark = spark
        self.tables = tables
        self.solver = solver
        self.exact_quantiles = exact_quantiles
        self.steps = steps
        self._held: list[DataFrame] = []
        self._written: dict[str, str] = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        out = materialize(df)
        self._held.append(out)
        return out

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """df as read back from a table of that name, written when first asked for and shared by all who ask later."""
        if name not in self._written:
            path = f"{scratch_dir(self.spark, name)}/rows"
            df.write.parquet(path)
            self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(self._written[name])

    def share_inputs(self, other: "ChurnRun") -> None:
        """Reuses another run's features and design matrix (same snapshot,
        different solver), so only the fit and what follows are recomputed."""
        for name in ("responses", "satisfaction", "unfilled", "medians", "features", "model_input", "stats",
                     "design"):
            if name in other.__dict__:
                self.__dict__[name] = other.__dict__[name]

    def release(self) -> None:
        """Frees the materialised intermediate tables of this run."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    # ------------------------------------------------------------ features
    @cached_property
    def responses(self) -> DataFrame:
        """Answer rows with metric, stage and score (lazy)."""
        return responses_conformed(self.tables)

    @cached_property
    def satisfaction(self) -> DataFrame:
        """Per-customer NPS/CSAT aggregates (plus one row for unkeyed answers),
        computed once; the run stops here when NPS or CSAT answers are missing."""
        sat = self._keep(profiles.satisfaction_profile(self.responses, include_unkeyed=True))
        profiles.check_metric_presence(sat)
        return sat

    @cached_property
    def unfilled(self) -> DataFrame:
        return self._keep(features.unfilled_features(self.tables, self.responses, self.satisfaction))

    @cached_property
    def medians(self) -> dict[str, tuple[float | None, int]]:
        return features.feature_medians(self.unfilled, exact=self.exact_quantiles)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, gaps filled with medians."""
        return features.fill_with_medians(self.unfilled, self.medians)

    # ------------------------------------------------------------ model
    @cached_property
    def model_input(self) -> DataFrame:
        return features.model_features(self.features)

    @cached_property
    def stats(self):
        return model.standardization_stats(self.model_input)

    @cached_property
    def design(self) -> DataFrame:
        return self._keep(model.model_input_matrix(self.model_input, self.stats))

    @cached_property
    def weights(self) -> np.ndarray:
        if self.solver == "converged":
            return model.fit_converged(self.design)
        return model.fit_fixed_step(self.design, steps=self.steps)

    # ------------------------------------------------------------ scores
    @cached_property
    def unranked(self) -> DataFrame:
        """Feature rows with unrounded p and Prob_Churn; weights and scaling enter
        as literals, so scoring is a narrow projection of the feature table."""
        p = model.probability(model.standardized_terms(self.stats), self.weights)
        scored = self.features.withColumn("p", p)
        return self._keep(scored.withColumn("Prob_Churn", pct1(F.col("p"))))

    @cached_property
    def cutoffs(self) -> dict:
        return risk.risk_cutoffs(self.unranked, exact=self.exact_quantiles)

    @cached_property
    def scored(self) -> DataFrame:
        """Every customer row with features, p, Prob_Churn, tier and actions."""
        out = risk.with_tiers(self.unranked, self.cutoffs)
        return out.select(*config.SCORED_TABLE_COLUMNS, "p")

    def churn_scores(self) -> DataFrame:
        return self.scored.select(*config.SCORED_TABLE_COLUMNS)

    @cached_property
    def alerts(self) -> DataFrame:
        """Alert rows (two highest tiers) with their global rank."""
        return risk.alert_list(self.churn_scores())

    # ------------------------------------------------------------ evaluation
    @cached_property
    def sample(self) -> DataFrame:
        return self._keep(evaluation.evaluation_sample(self.scored))

    @cached_property
    def metrics(self) -> dict:
        return evaluation.model_metrics(self.sample)

    def weights_frame(self) -> DataFrame:
        return model.weights_frame(self.spark, self.weights)


_RUNS: dict[tuple, ChurnRun] = {}
_REPORTS: dict[tuple, list[dict]] = {}
_SNAPSHOTS: dict[tuple, tuple] = {}
_RUNS_LOCK = threading.RLock()


def _folder(spark: SparkSession, root: str, fmt: str) -> tuple:
    return (id(spark), spark.sparkContext.applicationId, root, fmt)


def forget_runs(spark: SparkSession, root: str, fmt: str | None = None) -> None:
    """Drops the load report and every run over a source folder, whatever its solver.

    Their cached tables are released; frames handed out earlier stay valid:
    they recompute from lineage or read their checkpoint.
    """
    folder = _folder(spark, root, fmt or source_format(spark, root))
    with _RUNS_LOCK:
        _REPORTS.pop(folder, None)
        _SNAPSHOTS.pop(folder, None)
        for key in [k for k in _RUNS if k[:4] == folder]:
            _RUNS.pop(key).release()


def _follow_source(spark: SparkSession, root: str, fmt: str) -> tuple:
    """Forgets what was computed from a folder whose files have changed since."""
    folder, now = _folder(spark, root, fmt), source_snapshot(spark, root, fmt)
    if _SNAPSHOTS.get(folder) != now:
        forget_runs(spark, root, fmt)
        _SNAPSHOTS[folder] = now
    return folder


def report_for(spark: SparkSession, root: str, fmt: str | None = None) -> list[dict]:
    """The load report of a source folder, computed once per session and snapshot."""
    fmt = fmt or source_format(spark, root)
    with _RUNS_LOCK:
        folder = _follow_source(spark, root, fmt)
        if folder not in _REPORTS:
            _REPORTS[folder] = source_report(spark, root, fmt)
        return _REPORTS[folder]


def run_for(spark: SparkSession, root: str, fmt: str | None = None, solver: str = "fixed_step",
            exact_quantiles: bool = True) -> ChurnRun:
    """The run for this session and the folder's present files, cached until they change.

    Without a format, the sheets are read as Parquet, or as CSV where there are only such files.
    """
    fmt = fmt or source_format(spark, root)
    with _RUNS_LOCK:
        folder = _follow_source(spark, root, fmt)
        key = (*folder, solver, exact_quantiles)
        run = _RUNS.get(key)
        if run is None:
            sibling = next((r for k, r in _RUNS.items() if k[:4] == folder and k[5] == exact_quantiles), None)
            if sibling is not None:
                tables = sibling.tables
            else:
                require_tables(spark, root, report_for(spark, root, fmt))
                tables = load_tables(spark, root, fmt, check=False)
            run = ChurnRun(spark, tables, solver=solver, exact_quantiles=exact_quantiles)
            if sibling is not None:
                run.share_inputs(sibling)
            _RUNS[key] = run
        return run
