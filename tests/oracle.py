"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same(spark_df, root: str, sql: str, keys, tol: float = 1e-6) -> None:
    """Same columns, same keys, and equal values (doubles within ``tol``)."""
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    key_idx = [cols.index(k) for k in keys]

    def key(r):
        return tuple(round(r[i], 9) if isinstance(r[i], float) else r[i] for i in key_idx)

    g = {key(r): r for r in rows_of(got, cols)}
    w = {key(r): r for r in rows_of(want, cols)}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert len(w) == len(want), "duplicate keys in reference result"
    missing, extra = set(w) - set(g), set(g) - set(w)
    assert not missing and not extra, (f"missing {sorted(missing, key=str)[:5]} "
                                       f"extra {sorted(extra, key=str)[:5]}")
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, wr):
            if isinstance(a, float) and isinstance(b, float):
                if abs(a - b) > tol * max(1.0, abs(b)):
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"


def assert_same_multiset(spark_df, root: str, sql: str, tol: float = 1e-9) -> None:
    """Same columns and the same rows with multiplicity, for results without a key."""
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)

    def canon(pdf):
        rows = [tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                for r in rows_of(pdf, cols)]
        return sorted(rows, key=repr)

    assert canon(got) == canon(want)
