"""Comparison helpers: results compared as bags of normalised rows."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    out = {}
    for r in rows:
        k = tuple(norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def assert_same_bag(actual_rows, expected_rows):
    a, b = bag(actual_rows), bag(expected_rows)
    if a != b:
        extra = [k for k in a if a[k] != b.get(k)][:5]
        missing = [k for k in b if b[k] != a.get(k)][:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows\nonly actual: {extra}\nonly expected: {missing}")
