"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from datetime import datetime

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        out.append((v is None, "" if v is None else v))
    return tuple(out)


def close(a, b, rel=REL, abs_=ABS) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_same_rows(spark_df, con, sql: str, keys: list[str], rel=REL, allow=None) -> int:
    """Spark rows equal the SQL rows as a multiset, ordered by ``keys``; ``allow(col, srow, drow)`` may excuse a cell."""
    cols = spark_df.columns
    got = [tuple(_norm(list(r))) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    dcols = rel_.columns
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], f"columns differ: {cols} vs {dcols}"
    want = [tuple(_norm(list(r))) for r in rel_.fetchall()]
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: _sort_key(r, idx))
    want.sort(key=lambda r: _sort_key(r, idx))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = []
    for g, w in zip(got, want):
        for i, c in enumerate(cols):
            if not close(g[i], w[i], rel):
                if allow and allow(c, dict(zip(cols, g)), dict(zip(cols, w))):
                    continue
                bad.append((c, g, w))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(got)
