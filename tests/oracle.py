"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "positions",
    "position_lines",
    "review_labels",
    "score_requests",
    "gear_types",
    "feature_manifests",
]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x if not (isinstance(x, float) and pd.isna(x)) else None) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    pdf = df.toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    for c in pdf.columns:
        pdf[c] = [
            pd.Timestamp(x) if hasattr(x, "year") and hasattr(x, "hour") else x for x in pdf[c]
        ]
    return rows_of(pdf)


def assert_same(df, base_dir: str, sql: str) -> None:
    expected = duck(base_dir, sql)
    assert list(df.columns) == list(expected.columns), (df.columns, list(expected.columns))
    exp = expected.astype(object).where(pd.notna(expected), None)
    got_rows = spark_rows(df)
    exp_rows = rows_of(exp)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e), (g, e)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
            if not math.isclose(x, float(y), rel_tol=1e-6, abs_tol=1e-5):
                return False
        elif isinstance(y, float) and isinstance(x, int):
            if not math.isclose(float(x), y, rel_tol=1e-6, abs_tol=1e-5):
                return False
        elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
            if pd.Timestamp(x) != pd.Timestamp(y):
                return False
        elif x != y:
            return False
    return True
