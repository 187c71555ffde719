"""Test helpers: table folders, DuckDB over the same tables, and comparison of results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["listen_events", "song_catalog", "event_json", "song_json", "jsonpaths", "song_genres", "clean_event_json", "clean_song_json"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, type-tagged form of one cell."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (int, float)):
        return float(v)
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(canon(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    sort_key = lambda r: tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in r)
    return sorted(rows, key=sort_key)


def assert_same_rows(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    assert list(spark_pdf.columns) == list(oracle_pdf.columns), (list(spark_pdf.columns), list(oracle_pdf.columns))
    assert len(spark_pdf) == len(oracle_pdf), (len(spark_pdf), len(oracle_pdf))
    for x, y in zip(rows_of(spark_pdf), rows_of(oracle_pdf)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
