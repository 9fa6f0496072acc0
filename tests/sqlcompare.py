"""Helpers to compare a Spark job with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("klines", "kline_payloads", "stage_lines", "predict_requests", "watchlist")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Same columns, same keys, doubles equal within ``tol``, relative to their size."""
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_df.columns), (list(sp.columns), list(duck_df.columns))
    sp = sp.sort_values(key).reset_index(drop=True)
    dk = duck_df.sort_values(key).reset_index(drop=True)
    assert len(sp) == len(dk), (len(sp), len(dk))
    bad = []
    for a, b in zip(rows(sp), rows(dk)):
        for col, x, y in zip(sp.columns, a, b):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = abs(float(x) - float(y)) <= tol * max(abs(float(x)), abs(float(y))) + 1e-15
            else:
                ok = x == y
            if not ok:
                bad.append((col, a[: len(key)], x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
