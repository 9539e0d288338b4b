"""Comparing a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                     rel: float = 1e-9, abs_tol: float = 1e-9, ignore: tuple[str, ...] = ()) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert [c.lower() for c in a_cols] == [c.lower() for c in e_cols], (a_cols, e_cols)
    keep = [i for i, c in enumerate(a_cols) if c not in ignore]
    a_rows = sorted((tuple(r[i] for i in keep) for r in a_rows), key=_sort_key)
    e_rows = sorted((tuple(r[i] for i in keep) for r in e_rows), key=_sort_key)
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    for n, (x, y) in enumerate(zip(a_rows, e_rows)):
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"row {n}: {x} != {y}"
