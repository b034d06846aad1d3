"""Helpers to compare a Spark result with rows computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "census_people", "voter_roll", "labour_survey", "ldp_reports", "examples", "teacher_predictions",
    "secret_shares", "run_log", "rdp_ledger", "epoch_metrics",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    """Column names and rows fetched from DuckDB, keeping NULL distinct from NaN."""

    def __init__(self, columns: list[str], data: list[tuple]):
        self.columns = columns
        self.data = data


def sql_frame(root: str, sql: str) -> Result:
    cur = duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, __import__("decimal").Decimal):
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(1e-6, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def _sort_key(r):
    return tuple((0, "") if v is None else (1, str(v)) for v in r)


def assert_same(spark_df, expected: Result, rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows (floats to 6 places or ``rel``)."""
    cols = list(spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = got, [tuple(_norm(v) for v in r) for r in expected.data]
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, bad[:5]
