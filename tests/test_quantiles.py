"""Exact order statistics by histogram refinement against NumPy."""

import numpy as np
import pytest

from retentio.operators.quantiles import exact_medians, exact_percentiles, order_statistics


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(11)
    n = 5000
    a = rng.normal(size=n)
    b = rng.integers(0, 7, size=n).astype(float)      # heavy ties
    c = np.where(rng.random(n) < 0.3, np.nan, rng.exponential(size=n))  # nulls
    rows = [(float(a[i]), float(b[i]), None if np.isnan(c[i]) else float(c[i])) for i in range(n)]
    return spark.createDataFrame(rows, "a double, b double, c double"), a, b, c[~np.isnan(c)]


@pytest.mark.parametrize("buckets,fetch", [(8, 50), (64, 10), (2048, 20000)])
def test_ranks_match_sorting(frame, buckets, fetch):
    df, a, b, c = frame
    want = {"a": np.sort(a), "b": np.sort(b), "c": np.sort(c)}
    requests = {k: [0, 1, len(v) // 3, len(v) // 2, len(v) - 1] for k, v in want.items()}
    got = order_statistics(df, requests, buckets=buckets, fetch_limit=fetch)
    for (col, k), v in got.items():
        assert v == want[col][k]


def test_medians_and_percentiles(frame):
    df, a, b, c = frame
    med = exact_medians(df, ["a", "b", "c"], buckets=16, fetch_limit=100)
    assert med["a"] == (np.median(a), len(a))
    assert med["b"] == (np.median(b), len(b))
    assert med["c"][0] == pytest.approx(np.median(c), rel=0, abs=0)
    pct = exact_percentiles(df, ["a"], [0.5, 0.75, 0.9], buckets=16, fetch_limit=100)["a"]
    np.testing.assert_allclose(pct, np.percentile(a, [50, 75, 90]), rtol=0, atol=1e-15)


def test_hand_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_medians(df, ["v"])["v"] == (2.5, 4)
    ten = spark.createDataFrame([(i / 10,) for i in range(1, 11)], "p double")
    p50, p75, p90 = exact_percentiles(ten, ["p"], [0.5, 0.75, 0.9])["p"]
    assert (p50, p75, p90) == pytest.approx((0.55, 0.775, 0.91))
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_medians(empty, ["v"])["v"] == (None, 0)


def test_values_at_both_ends_of_the_number_range(spark):
    values = [1.5e308, -1.5e308] + [float(k) for k in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert order_statistics(df, {"v": [100]}, buckets=16, fetch_limit=20)[("v", 100)] == sorted(values)[100]
