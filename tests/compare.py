"""Comparing a Spark result with rows from DuckDB or a brute-force model.

Rows are compared as multisets.  Values are normalized first: timestamps
to naive UTC, dates to ISO text, floats rounded to a relative tolerance,
structs and lists recursively.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["networks", "stations", "poll_responses", "feed_messages", "forecast_replies", "stored_predictions"]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> collections.Counter:
    return collections.Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _plain(v):
    """Normalize without rounding floats."""
    return _norm(v, 0) if not isinstance(v, (float, Decimal, list, tuple, dict)) and not hasattr(v, "asDict") else (
        float(v) if isinstance(v, Decimal) else (
            v if isinstance(v, float) else (
                tuple((k, _plain(x)) for k, x in v.items()) if isinstance(v, dict) else (
                    tuple((k, _plain(x)) for k, x in v.asDict().items()) if hasattr(v, "asDict")
                    else tuple(_plain(x) for x in v)
                )
            )
        )
    )


def _shape(v):
    if isinstance(v, float):
        return "<f>"
    if isinstance(v, tuple):
        return tuple(_shape(x) for x in v)
    return v


def _floats(v, out):
    if isinstance(v, float):
        out.append(v)
    elif isinstance(v, tuple):
        for x in v:
            _floats(x, out)
    return out


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality with floats compared to a relative tolerance."""
    a = [tuple(_plain(v) for v in r) for r in left]
    b = [tuple(_plain(v) for v in r) for r in right]
    if len(a) != len(b):
        na, nb = normalize(left, 6), normalize(right, 6)
        return False, f"{len(a)} rows vs {len(b)}\n" + diff(na, nb)
    ga: dict = collections.defaultdict(list)
    gb: dict = collections.defaultdict(list)
    for r in a:
        ga[_shape(r)].append(_floats(r, []))
    for r in b:
        gb[_shape(r)].append(_floats(r, []))
    for key in set(ga) | set(gb):
        xs = sorted(ga.get(key, []), key=lambda f: [(math.isnan(x), x) for x in f])
        ys = sorted(gb.get(key, []), key=lambda f: [(math.isnan(x), x) for x in f])
        if len(xs) != len(ys):
            return False, f"group {key!r}: {len(xs)} vs {len(ys)} rows"
        for fx, fy in zip(xs, ys):
            if not all(_close(p, q, rel) for p, q in zip(fx, fy)):
                return False, f"group {key!r}: {fx} vs {fy}"
    return True, ""


def spark_rows(df):
    """Collect a Spark DataFrame as tuples, timestamps as naive UTC."""
    return [tuple(r) for r in df.collect()]


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in expected ({sum((b - a).values())}): {only_b}"
