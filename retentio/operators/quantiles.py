"""Exact order statistics without gathering a column into one task.

Spark's exact `percentile` / `median` merge every distinct value of a column
into a single task. Here each requested rank is found by histogram
refinement instead: every pass is one grouped aggregate (count, min and max
per bucket, combined map-side), whose few thousand result rows narrow the
value interval holding the rank. Once the interval holds few enough values,
they are fetched and the rank is read off exactly. Memory per task and on
the Spark driver stays bounded by the bucket count and `fetch_limit`,
whatever the table size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 2048
DEFAULT_FETCH_LIMIT = 20_000
MAX_PASSES = 40


@dataclass
class _Target:
    column: str
    rank: int            # 0-based rank among the column's sorted non-null values
    lo: float
    hi: float
    below: int           # values strictly below lo
    inside: int          # values within [lo, hi]
    value: float | None = None


def _bucket(v, t: _Target, buckets: int):
    # Halved where the plain range would overflow.
    scale = 1.0 if math.isfinite(t.hi - t.lo) else 0.5
    width = (t.hi * scale - t.lo * scale) / buckets
    raw = F.floor((v * F.lit(scale) - F.lit(t.lo * scale)) / F.lit(width)).cast("long")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1))


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[int, float, float]]:
    """(non-null count, min, max) per column, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def order_statistics(df: DataFrame, requests: dict[str, list[int]],
                     stats: dict[str, tuple[int, float, float]] | None = None,
                     buckets: int = DEFAULT_BUCKETS,
                     fetch_limit: int = DEFAULT_FETCH_LIMIT) -> dict[tuple[str, int], float]:
    """Exact k-th smallest non-null value for each (column, k) requested.

    df's columns must be numeric; values are compared as doubles.
    """
    columns = list(requests)
    if stats is None:
        stats = column_stats(df, columns)
    targets: list[_Target] = []
    for c, ranks in requests.items():
        n, lo, hi = stats[c]
        for k in sorted(set(ranks)):
            if not 0 <= k < n:
                raise ValueError(f"rank {k} outside 0..{n - 1} for column {c}")
            targets.append(_Target(c, k, float(lo), float(hi), 0, n))
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns])

    for _ in range(MAX_PASSES):
        for t in targets:
            if t.value is None and t.lo == t.hi:
                t.value = t.lo
        active = [t for t in targets if t.value is None and t.inside > fetch_limit]
        if not active:
            break
        # Targets with the same column and interval share one histogram.
        groups: dict[tuple, list[_Target]] = {}
        for t in active:
            groups.setdefault((t.column, t.lo, t.hi), []).append(t)
        entries = []
        for i, ((column, lo, hi), members) in enumerate(groups.items()):
            v = F.col(column)
            inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
            entries.append(F.when(inside, F.struct(F.lit(i).alias("t"), _bucket(v, members[0], buckets).alias("b"),
                                                   v.alias("v"))))
        hist = (data.select(F.explode(F.array(*entries)).alias("e"))
                .filter(F.col("e").isNotNull())
                .groupBy(F.col("e.t").alias("t"), F.col("e.b").alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
                .collect())
        per_group: dict[int, list] = {}
        for r in hist:
            per_group.setdefault(r["t"], []).append(r)
        for i, members in enumerate(groups.values()):
            rows = sorted(per_group.get(i, []), key=lambda r: r["b"])
            for t in members:
                seen = t.below
                for r in rows:
                    if seen + r["n"] > t.rank:
                        t.lo, t.hi, t.below, t.inside = float(r["lo"]), float(r["hi"]), seen, r["n"]
                        break
                    seen += r["n"]

    pending = [t for t in targets if t.value is None]
    if any(t.inside > fetch_limit for t in pending):
        raise RuntimeError("the range of values did not narrow; refusing to fetch them all")
    if pending:
        groups = {}
        for t in pending:
            groups.setdefault((t.column, t.lo, t.hi), []).append(t)
        entries = []
        for i, (column, lo, hi) in enumerate(groups):
            v = F.col(column)
            entries.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)),
                                  F.struct(F.lit(i).alias("t"), v.alias("v"))))
        counts = (data.select(F.explode(F.array(*entries)).alias("e"))
                  .filter(F.col("e").isNotNull())
                  .groupBy(F.col("e.t").alias("t"), F.col("e.v").alias("v"))
                  .count().collect())
        per_group = {}
        for r in counts:
            per_group.setdefault(r["t"], []).append((r["v"], r["count"]))
        for i, members in enumerate(groups.values()):
            values = sorted(per_group.get(i, []))
            for t in members:
                seen = t.below
                for v, n in values:
                    if seen + n > t.rank:
                        t.value = float(v)
                        break
                    seen += n
    return {(t.column, t.rank): t.value for t in targets}


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation between neighbours, stable at both ends."""
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def exact_percentiles(df: DataFrame, columns: list[str], probs: list[float],
                      **kwargs) -> dict[str, list[float | None]]:
    """Percentiles interpolated linearly at position q·(n−1) of the sorted values."""
    stats = column_stats(df, columns)
    requests: dict[str, list[int]] = {}
    plan: dict[str, list] = {}
    for c in columns:
        n = stats[c][0]
        plan[c] = []
        if n == 0:
            continue
        for q in probs:
            pos = q * (n - 1)
            k0, k1 = math.floor(pos), math.ceil(pos)
            plan[c].append((k0, k1, pos - k0))
            requests.setdefault(c, []).extend([k0, k1])
    values = order_statistics(df, requests, stats, **kwargs) if requests else {}
    out = {}
    for c in columns:
        if not plan[c]:
            out[c] = [None] * len(probs)
            continue
        out[c] = [values[(c, k0)] if k0 == k1 else _lerp(values[(c, k0)], values[(c, k1)], frac)
                  for k0, k1, frac in plan[c]]
    return out


def exact_medians(df: DataFrame, columns: list[str], **kwargs) -> dict[str, tuple[float | None, int]]:
    """Median of each column's non-null values (mean of the middle two for an
    even count) and the count of non-null values."""
    stats = column_stats(df, columns)
    requests = {}
    for c in columns:
        n = stats[c][0]
        if n:
            requests[c] = [(n - 1) // 2, n // 2]
    values = order_statistics(df, requests, stats, **kwargs) if requests else {}
    out = {}
    for c in columns:
        n = stats[c][0]
        if not n:
            out[c] = (None, 0)
            continue
        a, b = values[(c, (n - 1) // 2)], values[(c, n // 2)]
        out[c] = (a if n % 2 else (a + b) / 2.0, n)
    return out


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000
                   ) -> dict[str, tuple[float | None, int]]:
    """Medians from mergeable quantile sketches (rank error about 1/accuracy),
    one aggregate pass; the count is exact."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.percentile_approx(c, 0.5, accuracy).alias(f"m{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (None if row[f"m{i}"] is None else float(row[f"m{i}"]), row[f"n{i}"])
            for i, c in enumerate(columns)}
