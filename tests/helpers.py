"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["trades", "feed_frames", "trade_messages", "candles", "signal_records",
          "execution_records", "position_records"]


def duck(base_dir: Path | str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return normalise(con.sql(sql).df())


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and any(isinstance(v, datetime.date)
                                       for v in s.dropna().head(1)):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def rows(df) -> pd.DataFrame:
    return normalise(df.toPandas())


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same columns, same rows (as multisets when ``key`` is None), floats close."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = key or list(actual.columns)
    a = actual.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    a = a.astype(object).where(pd.notna(a), None)
    e = e.astype(object).where(pd.notna(e), None)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _close(a.at[i, c], e.at[i, c], rel, abs_):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
                if len(bad) > 5:
                    break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ mismatches, first: {bad[:5]}"
