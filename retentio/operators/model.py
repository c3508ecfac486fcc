"""The churn model: design matrix, three logistic regressions, blended score.

Two solvers return the same weights table (member, term, position, weight,
blend):

* `fit_fixed_step` follows the published schedule exactly: every member starts
  at zero and takes a fixed number of full-batch gradient steps. A pass over NumPy
  blocks of the cached design matrix serves all steps of all members at
  once, from the gradients at about an eighth of them, and about a dozen passes settle them; executors sum the gradients as a
  tree, and what reaches the Spark driver depends on the schedule, not on the data.
* `fit_converged` solves the same penalised objectives to their optimum with
  MLlib's L-BFGS, in a few dozen passes, for very large inputs.

Scoring never leaves the JVM: the weights become literals in one column
expression.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio import config
from retentio.functions.columns import dot, sigmoid

# Rows per NumPy block of the design matrix, and the most blocks that one task goes through.
ROWS_PER_BLOCK = 4096
BLOCKS_PER_TASK = 64
# Arrays of sums added at a time.
FAN_IN = 32
# Points of a member's way at which the curvature is measured.
BENDS = 16
# The first steps are all measured. Of each longer stretch after them, only so many, by turns.
MEASURED_FIRST = 64
KNOTS = (19, 16)
# Passes after which every step is measured, if the steps have not settled by then.
SPARSE_PASSES = 16
# Once no weight moves by more than this, the curvature measured last is good enough.
NEAR = 1e-3
# The steps are settled once no weight on the way moves by more than this share.
SETTLED = 1e-13
N_TERMS = len(config.FEATURES) + 1

WEIGHTS_SCHEMA = "member int, term string, position int, weight double, blend double"


def standardization_stats(model_input: DataFrame) -> list[tuple[str, int, float, float]]:
    """(feature, position, mean, population sd) of each model feature, one pass."""
    aggs = []
    for i, c in enumerate(config.FEATURES):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = model_input.agg(*aggs).first()
    return [(c, i + 1, float(row[f"m{i}"]), float(row[f"s{i}"]))
            for i, c in enumerate(config.FEATURES)]


def stats_frame(spark, stats) -> DataFrame:
    return spark.createDataFrame(stats, "feature string, position int, mean double, sd double")


def standardized_terms(stats) -> list:
    """(v − mean) / (sd + 1e-8) per model feature, v = the feature or 0 when null.

    Works on the feature table and on the model input alike, so training and
    scoring see the very same doubles.
    """
    return [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s + config.SCALE_EPSILON)
            for c, _, m, s in stats]


def model_input_matrix(model_input: DataFrame, stats) -> DataFrame:
    """row_seq, N_Cliente, Churn and the standardised features as array<double>."""
    return model_input.select("row_seq", "N_Cliente", "Churn",
                              F.array(*standardized_terms(stats)).alias("features"))


# ---------------------------------------------------------------- fixed step

# Functions shipped to executors are built as closures over plain values, so
# the tasks need NumPy and Arrow but not this package.

def design_blocks(design: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> tuple[DataFrame, int, int, int]:
    """The design matrix as cached NumPy blocks (intercept first, label last), with the
    number of tasks they lie in, of rows and of churned rows."""
    counts = design.agg(F.count(F.lit(1)).alias("n"), F.sum("Churn").alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"] or 0)
    n_blocks = max(1, math.ceil(n / rows_per_block))
    tasks = max(min(n_blocks, design.sparkSession.sparkContext.defaultParallelism), math.ceil(n_blocks / BLOCKS_PER_TASK))

    def pack(batches):
        held = np.zeros((0, 0))
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                rows = np.column_stack([np.ones(len(x)), x, batch.column("Churn").to_numpy()])
                held = np.concatenate([held, rows]) if len(held) else rows
            while len(held) >= rows_per_block:
                yield pa.RecordBatch.from_arrays([pa.array([held[:rows_per_block].tobytes()], pa.binary())], ["block"])
                held = held[rows_per_block:]
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], ["block"])

    # Dealt out by row number and sorted, so that a block holds the same rows on every run.
    ordered = design.select("row_seq", "features", F.col("Churn").cast("double")).repartition(tasks, "row_seq").sortWithinPartitions("row_seq")
    return ordered.mapInArrow(pack, "block binary").persist(StorageLevel.MEMORY_AND_DISK), tasks, n, pos


def _knots(steps: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Some of a member's steps, and the matrix that carries values at these over to all steps.

    The weights move ever more slowly, so the stretches between which polynomials are fitted double in length.
    In each, count steps are taken, closer together towards its ends.
    """
    if steps <= 2 * MEASURED_FIRST:
        return np.arange(steps), np.eye(steps)
    stretches = math.ceil(math.log2((steps - 1) / MEASURED_FIRST))
    ends = np.geomspace(MEASURED_FIRST, steps - 1, stretches + 1).round().astype(int)
    inner = [np.unique(np.round(a + (b - a) * (1 - np.cos(np.linspace(0, np.pi, count))) / 2).astype(int)) for a, b in zip(ends, ends[1:])]
    knots = np.unique(np.concatenate([np.arange(MEASURED_FIRST), *inner]))
    carry = np.zeros((steps, len(knots)))
    for own in inner:
        at = np.arange(own[0], own[-1] + 1)
        for k in own:
            others = own[own != k]
            carry[at, np.searchsorted(knots, k)] = np.prod((at[:, None] - others) / (k - others), axis=1)
    carry[knots] = np.eye(len(knots))
    return knots, carry


class _Path:
    """One member's weights before each of its steps, as far as they are known."""

    def __init__(self, member, steps: int, rows: int):
        self.rate, self.doubled, self.rows = member.step, member.double_positives, rows
        self.penalty = np.append(0.0, np.full(N_TERMS - 1, 2.0 * member.l2))
        self.points, self.end = np.zeros((steps, N_TERMS)), np.zeros(N_TERMS)
        self.bends, self.curves = np.zeros(0, int), np.zeros((0, N_TERMS, N_TERMS))
        self.sparse = [_knots(steps, count) for count in KNOTS]

    def measure_at(self, turn: int, curved: bool) -> None:
        """Chooses the points for the next pass: some by turns, in the end all; the curvature only if asked for."""
        steps = len(self.points)
        self.knots, self.carry = self.sparse[turn % len(KNOTS)] if turn < SPARSE_PASSES else (np.arange(steps), np.eye(steps))
        # Smoothed alike, as a guessed way has small kinks at the bends.
        self.points = self.carry @ self.points[self.knots]
        # Where the slope's own slope is taken: densely at the start, where the weights move most.
        wanted = np.append(0, np.geomspace(1, max(steps - 1, 1), BENDS - 1).astype(int))[:steps]
        self.bent = np.unique(np.searchsorted(self.knots, np.minimum(wanted, steps - 1)))[:None if curved else 0]

    def walk(self, slopes: np.ndarray, curves: np.ndarray) -> float:
        """Takes all steps anew from the slopes at the measured points; returns how far any point moved.

        Where the new way leaves the known points, their slopes are corrected by
        the curvature between the two nearest bends.
        """
        if len(curves):
            self.bends, self.curves = self.knots[self.bent], curves / self.rows
        slopes, bends, curves, w, moved = self.carry @ slopes / self.rows, self.bends, self.curves, self.end * 0.0, 0.0
        after = np.minimum(np.searchsorted(bends, np.arange(len(slopes)), side="right"), len(bends) - 1)
        for s, k in enumerate(after):
            low, high = bends[max(k - 1, 0)], bends[k]
            share = min(1.0, (s - low) / (high - low)) if high > low else 0.0
            away = w - self.points[s]
            slope = slopes[s] + ((1.0 - share) * curves[max(k - 1, 0)] + share * curves[k]) @ away + self.penalty * w
            self.points[s], moved = w, max(moved, float(np.abs(away).max()))
            w = w - self.rate * slope
        self.end = w
        return moved


def _slopes_and_curves(paths: list[_Path]):
    """Per task, the sums over its rows of the loss's slope at every measured point and of its curvature at the bends, in one array."""
    prob_clip = config.PROB_CLIP
    # Negative, as the logistic function needs them.
    members = [(-p.points[p.knots].T, p.bent, p.doubled) for p in paths]

    def run(batches):
        slopes = [np.zeros(points.T.shape) for points, _, _ in members]
        curves = [np.zeros((len(bent), len(points) ** 2)) for points, bent, _ in members]
        for batch in batches:
            for block in batch.column("block"):
                rows = np.frombuffer(block.as_buffer()).reshape(-1, len(members[0][0]) + 1)
                # A few rows at a time: each meets every point of every path.
                for at in range(0, len(rows), 256):
                    x, y = rows[at:at + 256, :-1], rows[at:at + 256, -1:]
                    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1) if any(len(bent) for _, bent, _ in members) else None
                    for k, (points, bent, doubled) in enumerate(members):
                        # Far logits overflow to a probability of 0, which is clipped like any other.
                        with np.errstate(over="ignore"):
                            p = np.exp(x @ points)
                        p += 1.0
                        np.clip(np.reciprocal(p, out=p), prob_clip, 1.0 - prob_clip, out=p)
                        weight = 1.0 + y if doubled else 1.0
                        if products is not None:
                            curves[k] += (p[:, bent] * (1.0 - p[:, bent]) * weight).T @ products
                        p -= y
                        slopes[k] += p.T @ (x * weight)
        flat = np.concatenate([part.ravel() for pair in zip(slopes, curves) for part in pair])
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["part", "sums"])
    return run


def _summed(parts: DataFrame, count: int) -> np.ndarray:
    """The sum of the arrays of count tasks (part, sums), added in groups of FAN_IN until one group is left.

    Always in the same order, so a rerun gives the same weights to the last bit.
    """
    def add(batches):
        for batch in batches:
            for group, arrays in zip(batch.column("part"), batch.column("arrays")):
                total = sum(np.frombuffer(a["sums"].as_buffer()) for a in arrays)
                yield pa.RecordBatch.from_arrays([pa.array([group.as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["part", "sums"])

    while count > FAN_IN:
        grouped = parts.groupBy(F.floor(F.col("part") / FAN_IN).alias("part")).agg(F.sort_array(F.collect_list(F.struct("part", "sums"))).alias("arrays"))
        parts, count = grouped.mapInArrow(add, "part long, sums binary"), math.ceil(count / FAN_IN)
    return sum(np.frombuffer(r["sums"]) for r in sorted(parts.collect(), key=lambda r: r["part"]))


def fit_fixed_step(design: DataFrame, members=config.MEMBERS,
                   steps: dict[int, int] | None = None,
                   rows_per_block: int = ROWS_PER_BLOCK, ways: list[np.ndarray] | None = None) -> np.ndarray:
    """Weights (members × 23) after each member's fixed number of full-batch steps.

    Objective per member: mean of c_i·logloss + λ‖β‖², c_i = 2 for churned rows
    of a member that doubles positives, else 1; β excludes the intercept.
    `steps` overrides the schedule per member number.

    Taken one after another, the steps would need a pass over the data each. Instead,
    every pass measures the slope along a guessed way, and the
    way is walked anew with these slopes (Newton's method on the whole way). In practice a dozen passes
    settle a thousand steps to the last digits.

    The slope changes smoothly along the way, so it is measured at some of the points and carried over
    to those between. These points change from pass to pass: a way that no longer moves has
    been confirmed at others than it came from. If that doesn't happen, all points are measured;
    then what was right stays right and at least one more step becomes so with each pass.

    Fits of nearly the same rows can share a list `ways`, at first empty: each takes the ways it finds there as its first
    guess, which saves passes, and leaves its own.
    """
    blocks, tasks, n, pos = design_blocks(design, rows_per_block)
    paths = [_Path(m, (steps or {}).get(m.member, m.steps), n + pos if m.double_positives else n) for m in members]
    for p, way in zip(paths, ways or []):
        p.points = way
    moved = math.inf
    try:
        for turn in range(SPARSE_PASSES + max(len(p.points) for p in paths) if n else 0):
            for p in paths:
                p.measure_at(turn, moved > NEAR)
            sums = _summed(blocks.mapInArrow(_slopes_and_curves(paths), "part long, sums binary"), tasks)
            moved = 0.0
            for p in paths:
                slopes, curves, sums = np.split(sums, np.cumsum([len(p.knots) * N_TERMS, len(p.bent) * N_TERMS ** 2]))
                moved = max(moved, p.walk(slopes.reshape(-1, N_TERMS), curves.reshape(-1, N_TERMS, N_TERMS)))
            if moved <= SETTLED * max(1.0, *(float(np.abs(p.end).max()) for p in paths)):
                break
        if n and ways is not None:
            ways[:] = [p.points for p in paths]
        return np.array([p.end for p in paths])
    finally:
        blocks.unpersist()


# ---------------------------------------------------------------- converged

def fit_converged(design: DataFrame, members=config.MEMBERS, max_iter: int = 1000,
                  tol: float = 1e-10) -> np.ndarray:
    """Weights minimising each member's penalised objective (MLlib L-BFGS).

    MLlib minimises Σw·logloss/Σw + regParam/2·‖β‖², so regParam = 2λ; the
    features are already standardised, so MLlib's own scaling is off.
    """
    data = design.select(array_to_vector("features").alias("x"), F.col("Churn").cast("double").alias("y"))
    out = np.zeros((len(members), N_TERMS))
    data = data.withColumn("c", F.lit(1.0) + F.col("y")).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()

    def fit(m):
        lr = LogisticRegression(featuresCol="x", labelCol="y", regParam=2.0 * m.l2,
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=max_iter, tol=tol, family="binomial")
        if m.double_positives:
            lr = lr.setWeightCol("c")
        return lr.fit(data)

    try:
        # The members are independent: their fits run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(members)) as pool:
            fitted = list(pool.map(fit, members))
        for i, model_i in enumerate(fitted):
            out[i, 0] = model_i.intercept
            out[i, 1:] = model_i.coefficients.toArray()
    finally:
        data.unpersist()
    return out


# ---------------------------------------------------------------- scoring

def weights_rows(weights: np.ndarray, members=config.MEMBERS) -> list[tuple]:
    terms = ("intercept",) + config.FEATURES
    return [(m.member, terms[j], j, float(weights[i, j]), m.blend)
            for i, m in enumerate(members) for j in range(N_TERMS)]


def weights_frame(spark, weights: np.ndarray, members=config.MEMBERS) -> DataFrame:
    return spark.createDataFrame(weights_rows(weights, members), WEIGHTS_SCHEMA)


def probability(terms: list, weights: np.ndarray, members=config.MEMBERS):
    """Blended churn probability from the standardised feature terms."""
    x = [F.lit(1.0)] + list(terms)
    total = None
    for i, m in enumerate(members):
        part = F.lit(m.blend) * sigmoid(dot(weights[i], x))
        total = part if total is None else total + part
    return total


# ---------------------------------------------------------------- explanations

def blended_weights(weights: np.ndarray, members=config.MEMBERS) -> np.ndarray:
    """Σ blend_m · w_m: one weight per term, in standardised units."""
    return sum(m.blend * weights[i] for i, m in enumerate(members))


def feature_importance(spark, weights: np.ndarray, members=config.MEMBERS) -> DataFrame:
    """Each feature's blended weight, its members' weights and its rank by size."""
    blended = blended_weights(weights, members)
    rows = []
    for j, name in enumerate(config.FEATURES, start=1):
        rows.append((name, j, float(blended[j]), *[float(weights[i, j]) for i in range(len(members))]))
    order = sorted(range(len(rows)), key=lambda i: (-abs(rows[i][2]), rows[i][1]))
    ranked = [(*rows[i], r + 1) for r, i in enumerate(order)]
    member_cols = ", ".join(f"weight_m{m.member} double" for m in members)
    return spark.createDataFrame(
        ranked, f"feature string, position int, blended_weight double, {member_cols}, rank int")


def risk_drivers(scored: DataFrame, stats, weights: np.ndarray, top: int = 3,
                 members=config.MEMBERS) -> DataFrame:
    """Per customer row, the `top` features pushing its churn risk up most.

    A feature's contribution is its blended weight times the row's
    standardised value; the ranking is an array sort inside each row, so no
    row is ever compared with another.
    """
    blended = blended_weights(weights, members)
    terms = standardized_terms(stats)
    contribs = F.array(*[
        F.struct((F.lit(float(blended[j + 1])) * terms[j]).alias("c"), F.lit(name).alias("feature"))
        for j, name in enumerate(config.FEATURES)])
    ordered = F.sort_array(contribs, asc=False)
    cols = []
    for k in range(top):
        item = F.element_at(ordered, k + 1)
        cols += [F.when(item["c"] > 0, item["feature"]).alias(f"driver_{k + 1}"),
                 F.when(item["c"] > 0, item["c"]).alias(f"contribution_{k + 1}")]
    return scored.select("row_seq", "N_Cliente", "Prob_Churn", "Nivel_Riesgo", *cols)
