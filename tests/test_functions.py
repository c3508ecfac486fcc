"""Column expressions on hand-made values (some deliberately malformed)."""

import pytest
from pyspark.sql import functions as F

from retentio.functions.columns import normalize_stage, pct1, to_number


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_to_number(spark):
    cases = {"8": 8.0, "8.0": 8.0, " 8": 8.0, "  36 ": 36.0, "1e1": 10.0, ".5": 0.5, "-3": -3.0,
             "+2": 2.0, "7,5": None, "NaN": None, "inf": None, "1e999": None, "sin dato": None,
             "10/10": None, "": None, "48 hrs": None, "1.250,5": None, "5d": None, "8\n": None,
             "\t8": None, None: None}
    rows = one_column(spark, list(cases)).select("v", to_number("v").alias("n")).collect()
    for r in rows:
        assert r["n"] == cases[r["v"]], r


def test_stage_map(spark):
    cases = {"Comercialización": "Comercializacion", "comercializacion": "Comercializacion",
             "Implementación": "Implementacion", "implementacion": "Implementacion",
             "incidente": "Incidente", "Baja de Servicio": "Baja de servicio",
             "baja de servicio": "Baja de servicio", "Baja": "Baja de servicio",
             "INCIDENTE": "INCIDENTE", "comercialización": "comercialización", None: None}
    rows = one_column(spark, list(cases)).select("v", normalize_stage("v").alias("s")).collect()
    for r in rows:
        assert r["s"] == cases[r["v"]]


@pytest.mark.parametrize("num,den,want", [(1, 16, 6.2), (3, 16, 18.8), (1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5)])
def test_pct1_rounds_half_to_even(spark, num, den, want):
    got = spark.range(1).select(pct1(F.lit(num) / F.lit(den))).first()[0]
    assert got == want


@pytest.mark.parametrize("value,style,want", [
    (2545, "count", f"{2545:,}"), (1234567, "count", f"{1234567:,}"), (29.43, "pct1", "29.4%"),
    (62.5, "pct0", f"{62.5:.0f}%"), (0.71692, "dec3", "0.717"), (0.9255, "fraction_pct1", f"{0.9255:.1%}"),
    (7.25, "dec1", f"{7.25:.1f}"), (0.125, "fraction_pct1", f"{0.125:.1%}")])
def test_format_measure_matches_python_labels(spark, value, style, want):
    from retentio.functions.columns import format_measure
    got = spark.range(1).select(format_measure(F.lit(float(value)), style)).first()[0]
    assert got == want


def test_run_stamp(spark):
    import datetime as dt
    from retentio.functions.columns import run_stamp
    d, t = run_stamp(dt.datetime(2027, 1, 9, 3, 4, 5))
    assert tuple(spark.range(1).select(d, t).first()) == ("09/01/2027", "03:04:05")


def python_number(text):
    """Plain-Python statement of the number rule: trimmed of spaces, decimal or
    exponent notation, finite."""
    import math
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_to_number_matches_python_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Random text from the characters that make numbers (and break them).
    texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+-, \tNaIinf", max_size=8)),
                     min_size=50, max_size=200)

    @settings(max_examples=6, deadline=None)
    @given(texts)
    def check(values):
        rows = one_column(spark, values).select("v", to_number("v").alias("n")).collect()
        for r in rows:
            want = python_number(r["v"])
            assert (r["n"] is None and want is None) or r["n"] == want, (r["v"], r["n"], want)

    check()
