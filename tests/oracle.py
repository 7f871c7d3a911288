"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "tariffs", "cells", "subscribers", "subscriber_changes", "usage_records", "invoices",
    "campaign_contacts", "support_tickets", "region", "nation", "customer", "supplier", "part",
    "orders", "lineitem", "events", "documents", "embeddings", "pages", "benchmark", "labels",
    "conversations", "roaming_partners", "roaming_claims", "network_cells",
]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple(str(x) for x in _key(r)))


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or sorted(got.columns) == sorted(expected.columns), (
        list(got.columns), list(expected.columns))
    expected = expected[list(got.columns)]
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                if isinstance(u, dt.date) and not isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                    v = v.date()
                assert u == v, (x, y)
