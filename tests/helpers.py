"""Comparison helpers for tests."""

import math

import duckdb

SHEETS = ("clientes", "interacciones", "encuestas", "preguntas", "respuestas")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHEETS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def sort_key(row: dict, keys):
    return tuple((row[k] is None, _norm(row[k]) if row[k] is not None else 0) for k in keys)


def assert_same_rows(spark_rows, sql_rows, keys, columns=None, rel=1e-9):
    """Order-insensitive comparison keyed by `keys`, floats with a tolerance."""
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    columns = columns or list(spark_rows[0].keys()) if spark_rows else []
    a = sorted(spark_rows, key=lambda r: sort_key(r, keys))
    b = sorted(sql_rows, key=lambda r: sort_key(r, keys))
    for ra, rb in zip(a, b):
        for c in columns:
            assert same_value(ra[c], rb[c], rel=rel), (c, ra, rb)
