"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio import config

# Plain decimal or exponent notation, optionally signed: '8', '-3', '2.5',
# '.5', '1e1'. Comma decimals, words, 'NaN' and 'inf' do not match; \z (not $)
# so that a trailing line break does not pass either.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes null; any other text, white space included, is kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def normalize_stage(c: Column | str) -> Column:
    """Rewrites the known stage spellings; other values pass through."""
    c = col_of(c)
    expr = None
    for raw, canon in config.STAGE_MAP.items():
        expr = (F.when(c == raw, F.lit(canon)) if expr is None
                else expr.when(c == raw, F.lit(canon)))
    return expr.otherwise(c)


def is_pre_churn(stage: Column | str) -> Column:
    """True only for the three stages before cancellation (never null)."""
    return F.coalesce(col_of(stage).isin(*config.PRE_CHURN_STAGES), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Lenient number parse: trimmed decimal or exponent text with a finite value.

    Anything else ('7,5', '10/10', 'NaN', 'inf', words, '') becomes null.
    """
    text = F.trim(col_of(c).cast("string"))
    value = text.try_cast("double")
    # The pattern stands only in the condition, so that it is matched once for each row.
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def pct1(fraction: Column) -> Column:
    """fraction × 100 rounded to one decimal, ties to even."""
    return F.rint(fraction * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


def guarded_ratio(num: Column, den: Column, floor: float) -> Column:
    return num / F.greatest(den, F.lit(floor))


def count_where(cond: Column) -> Column:
    """Rows where cond is true; a null condition counts as false."""
    return F.count(F.when(cond, F.lit(1)))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamps x to [lo, hi] and keeps null as null."""
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clip(z, -config.LOGIT_CLIP, config.LOGIT_CLIP)))


def dot(weights: Iterable[float], terms: Iterable[Column]) -> Column:
    """Literal weights times columns, summed left to right."""
    total = None
    for w, t in zip(weights, terms):
        part = F.lit(float(w)) * t
        total = part if total is None else total + part
    return total


def segment_filter(df, segment: str | None):
    """Keeps rows of one segment (exact text); 'Todos' or no column keeps all."""
    if segment is None or segment == config.ALL_SEGMENTS or "Segmento" not in df.columns:
        return df
    return df.filter(F.col("Segmento") == F.lit(segment))


def tier_filter(df, tiers):
    """Keeps the chosen risk tiers; an empty list keeps every row."""
    tiers = list(tiers) if tiers is not None else []
    if not tiers:
        return df
    return df.filter(F.col("Nivel_Riesgo").isin(*tiers))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month 'yyyy-MM' of a timestamp."""
    day = utc_day(ts)
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


# Label styles of the report cards: integer counts with thousands separators,
# plain decimals, and percentages (optionally from a fraction).
MEASURE_STYLES = ("count", "dec1", "dec3", "pct0", "pct1", "fraction_pct1")


def format_measure(x: Column | str, style: str) -> Column:
    """A number as report text; rounding is half-to-even, as in the labels shown."""
    x = col_of(x)

    def plain(v, digits):
        return F.regexp_replace(F.format_number(v, digits), ",", "")

    if style == "count":
        return F.format_number(x, 0)
    if style == "dec1":
        return plain(x, 1)
    if style == "dec3":
        return plain(x, 3)
    if style == "pct0":
        return F.concat(plain(x, 0), F.lit("%"))
    if style == "pct1":
        return F.concat(plain(x, 1), F.lit("%"))
    if style == "fraction_pct1":
        return F.concat(plain(x * F.lit(100.0), 1), F.lit("%"))
    raise ValueError(f"unknown style {style!r}; expected one of {MEASURE_STYLES}")


def run_stamp(ts) -> tuple[Column, Column]:
    """(run date 'dd/MM/yyyy', sync time 'HH:mm:ss') of a given run time, as
    literals formatted from the time given (whatever the session time zone)."""
    return F.lit(ts.strftime("%d/%m/%Y")), F.lit(ts.strftime("%H:%M:%S"))
