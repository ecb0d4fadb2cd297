"""Helpers that compare a Spark result with an SQL statement of it run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("store_profiles", "sensor_readings", "saved_sessions", "session_predictions",
          "design_runs", "study_settings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def normalise(rows, places: int = 5) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, places: int = 5, close: float | None = None):
    """Return (missing_in_spark, extra_in_spark) multisets after rounding.

    With ``close``, rows that differ only in floats within ``close`` are matched.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a, b = normalise(d_rows, places), normalise(s_rows, places)
    missing, extra = a - b, b - a
    if close and missing and extra:
        missing, extra = _match_close(missing, extra, close)
    return missing, extra


def _close_row(r1, r2, tol) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) and isinstance(y, float):
            if not (x == y or abs(x - y) <= tol * max(1.0, abs(x))):
                return False
        elif x != y:
            return False
    return True


def _match_close(missing: Counter, extra: Counter, tol: float):
    m = list(missing.elements())
    e = list(extra.elements())
    left = []
    for r in m:
        for i, x in enumerate(e):
            if _close_row(r, x, tol):
                e.pop(i)
                break
        else:
            left.append(r)
    return Counter(left), Counter(e)
