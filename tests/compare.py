"""Comparison of query results as multisets of rows, with float tolerance."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["credit_months", "upload_files", "upload_lines", "model_scores"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def mismatches(got: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> list:
    """Rows present in one side but not the other (after normalization)."""
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    a, b = rows(got, cols), rows(expected, cols)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    extra = list((ca - cb).elements())[:limit]
    missing = list((cb - ca).elements())[:limit]
    return [("spark_only", r) for r in extra] + [("oracle_only", r) for r in missing] + [("counts", len(a), len(b))]
