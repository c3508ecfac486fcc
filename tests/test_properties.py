"""Property tests of the distributed operators on random data with ties and nulls."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retentio.operators.ordering import global_rank
from retentio.operators.quantiles import order_statistics

values = st.lists(st.one_of(st.none(), st.sampled_from([-2.5, 0.0, 1.0, 1.0, 3.25, 1e6]),
                            st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=300)


def test_order_statistics_equal_sorting(spark):
    @settings(max_examples=8, deadline=None)
    @given(values, st.integers(2, 16), st.integers(1, 40), st.data())
    def check(vals, buckets, fetch, data):
        present = sorted(v for v in vals if v is not None)
        if not present:
            return
        ranks = data.draw(st.lists(st.integers(0, len(present) - 1), min_size=1, max_size=4))
        df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(3)
        got = order_statistics(df, {"v": ranks}, buckets=buckets, fetch_limit=fetch)
        for k in ranks:
            assert got[("v", k)] == present[k]

    check()


def test_global_rank_is_a_permutation_in_order(spark):
    @settings(max_examples=6, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), min_size=0, max_size=200),
           st.integers(1, 6))
    def check(rows, parts):
        data = [(i, a, b) for i, (a, b) in enumerate(rows)]
        df = spark.createDataFrame(data, "row_seq bigint, a int, b int").repartition(parts)
        order = [F.col("a").desc_nulls_last(), F.col("b").asc(), F.col("row_seq").asc()]
        got = {r["row_seq"]: r["rank"] for r in global_rank(df, order, "rank").collect()}
        want = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
        assert [got[r[0]] for r in want] == list(range(1, len(data) + 1))

    check()
