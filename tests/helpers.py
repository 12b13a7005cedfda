"""Shared test helpers: compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["rental_hours", "rental_systems", "model_runs", "run_importances",
          "forecasts", "scenarios"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v, digits: int) -> str:
    """One canonical text per value so both engines' results compare."""
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return str(int(v))
    if isinstance(v, float) or type(v).__name__.startswith("float"):
        r = round(float(v), digits) + 0.0
        return str(int(r)) if r.is_integer() and abs(r) < 1e15 else repr(r)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    return str(v)


def _is_float(v) -> bool:
    return isinstance(v, float) or type(v).__name__.startswith("float")


def _normalise(frame: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = {}
    for c in frame.columns:
        vals = frame[c].astype(object).tolist()
        out[c] = [float(v) if _is_float(v) and not math.isnan(v) else _canon(v, digits)
                  for v in vals]
    return pd.DataFrame(out, columns=list(frame.columns))


def _sort_text(v) -> str:
    return f"{v:.6g}" if isinstance(v, float) else str(v)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except ValueError:
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sorted_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = list(frame.itertuples(index=False, name=None))
    return sorted(rows, key=lambda r: tuple(_sort_text(v) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6, rel: float = 1e-9) -> None:
    """Same columns (by name, in order) and the same multiset of rows.

    Doubles compare with a relative tolerance; everything else exactly.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = _sorted_rows(_normalise(got, digits))
    b = _sorted_rows(_normalise(expected, digits))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    cols = list(got.columns)
    bad = []
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if not _same(va, vb, rel):
                bad.append((c, va, vb))
    if bad:
        raise AssertionError(f"{len(bad)} values differ, e.g. {bad[:5]}")
