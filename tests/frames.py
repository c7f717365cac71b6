"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["allegation", "allegation_area", "area", "race_population", "police_unit",
          "allegation_category", "complainant", "officer", "officer_history",
          "officer_allegation"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _plain(x):
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        return x
    if hasattr(x, "item") and not hasattr(x, "isoformat"):
        return x.item()
    return x


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (1, f"{float(v):.6g}")
    return (1, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_plain(x) for x in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u is None or v is None:
                assert u is None and v is None, (x, y)
            elif isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12), (x, y)
            elif hasattr(u, "isoformat") or hasattr(v, "isoformat"):
                assert pd.Timestamp(u) == pd.Timestamp(v), (x, y)
            else:
                assert u == v or str(u) == str(v), (x, y)
