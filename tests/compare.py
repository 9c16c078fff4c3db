"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("stations", "api_responses", "hourly_readings", "daily_history", "history_exports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(raw: list[tuple]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in raw]

    def key(row):
        return tuple(
            (0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (2, str(v)) for v in row
        )

    return sorted(rows, key=key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected, rel: float = 1e-9) -> None:
    """Same columns (by name) and the same multiset of rows, floats within ``rel``.

    ``expected`` is a DuckDB relation. Rows are compared as Python values, so a
    NULL and a NaN stay different.
    """
    got_cols = spark_df.columns
    exp_cols = list(expected.columns)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    a = _rows([tuple(r) for r in spark_df.collect()])
    b = _rows(expected.fetchall())
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_same(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def assert_frames_close(got, expected, rel: float = 1e-9) -> None:
    """Two Spark frames hold the same multiset of rows (floats within ``rel``)."""
    assert got.columns == expected.columns, (got.columns, expected.columns)
    a = _rows([tuple(r) for r in got.collect()])
    b = _rows([tuple(r) for r in expected.collect()])
    assert len(a) == len(b), f"{len(a)} rows, {len(b)} expected"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_same(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
