"""Compare a Spark result with the same result stated in SQL and run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "event_log",
    "bit_lines",
    "item_lines",
    "log_lines",
    "social_edges",
    "member_circles",
    "edge_file_lines",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    actual, expected = _normal(actual), _normal(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = [c for c in actual.columns if actual[c].dtype.kind not in "f"]
    a = actual.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for i in range(len(a)):
        for c in a.columns:
            va, ve = a.at[i, c], e.at[i, c]
            va = None if va is pd.NaT or (not isinstance(va, str) and pd.isna(va)) else va
            ve = None if ve is pd.NaT or (not isinstance(ve, str) and pd.isna(ve)) else ve
            if hasattr(va, "item"):
                va = va.item()
            if hasattr(ve, "item"):
                ve = ve.item()
            if isinstance(va, pd.Timestamp):
                va = va.to_pydatetime()
            if isinstance(ve, pd.Timestamp):
                ve = ve.to_pydatetime()
            assert _same(va, ve, rel, abs_), f"row {i} column {c}: {va!r} != {ve!r}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def check_against_sql(df, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-9):
    expected = duck(folder).execute(sql).df()
    assert_frames_match(spark_rows(df), expected, rel, abs_)
