"""Order-insensitive comparison of a Spark result with DuckDB SQL of the expected results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bar_store", "kline_pulls", "ticks", "catalog_docs", "backtest_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key_columns=None, rel=1e-7, abs_tol=1e-9):
    """Rows must match as multisets; floats within tolerance. Rows are matched by key columns
    (exact) when given, otherwise by sorting on every column."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if key_columns:
        idx = [columns.index(k) for k in key_columns]
        lmap = {tuple(r[i] for i in idx): r for r in left}
        rmap = {tuple(r[i] for i in idx): r for r in right}
        assert len(lmap) == len(left), "key repeats in result"
        missing = set(rmap) - set(lmap)
        assert not missing, f"keys missing: {sorted(missing, key=str)[:5]}"
        pairs = [(lmap[k], rmap[k]) for k in rmap]
    else:
        pairs = list(zip(sorted(left, key=_key), sorted(right, key=_key)))
    bad = []
    for lrow, rrow in pairs:
        for c, a, b in zip(columns, lrow, rrow):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, a, b, lrow[:3]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
