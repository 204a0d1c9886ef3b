"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Structs as tuples of their values, also inside arrays."""
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    return [_plain(x) for x in v] if isinstance(v, list) else v


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if math.isnan(x) and math.isnan(y):
                continue
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if not rows_equal(list(x), list(y), rel, abs_):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def assert_matches_sql(df, sql: str, data_dir: str, rel=1e-6, abs_=1e-6):
    """Same columns, same row count and the same rows (order-insensitive, floats within tolerance)."""
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    res = duck(data_dir).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(map(_plain, r)) for r in res.fetchall()]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got_s = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
    want_s = sorted(want, key=lambda r: _key(tuple(_norm(v) for v in r)))
    bad = [(g, w) for g, w in zip(got_s, want_s) if not rows_equal(list(g), list(w), rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
