"""Compare a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["depot_sales", "node_sales", "monthly_panel", "series_flags", "forecast_requests",
          "exog_monthly", "route_rules"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6e}")
                 for v in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in r))
    return sorted(out, key=_sort_key)


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) >= 10 else a == b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None):
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if key:
        ki = [cols.index(k) for k in key]
        g = {tuple(str(r[i]) for i in ki): r for r in rows_of(got, cols)}
        e = {tuple(str(r[i]) for i in ki): r for r in rows_of(expected, cols)}
        assert len(g) == len(got), "result key is not unique"
        assert g.keys() == e.keys(), f"keys differ, e.g. {sorted(g.keys() ^ e.keys())[:3]}"
        for k, x in g.items():
            y = e[k]
            for c, a, b in zip(cols, x, y):
                assert close(a, b), f"{c} at {k}: {a!r} != {b!r}"
        return
    ga, ea = rows_of(got, cols), rows_of(expected, cols)
    for x, y in zip(ga, ea):
        assert all(close(a, b) for a, b in zip(x, y)), f"{x} != {y}"
