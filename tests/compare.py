"""Result comparison helpers: equal multisets of rows, floats within a tolerance.

Rows are plain tuples (from ``collect()`` or DuckDB ``fetchall()``), so NULL
and NaN stay distinct: NULL is ``None`` and NaN becomes the marker ``"NaN"``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    return v


def rows_of(seq) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in seq]


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return rows_of(pdf.itertuples(index=False))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            numeric = (int, float)
            if isinstance(x, float) or isinstance(y, float):
                assert isinstance(x, numeric) and isinstance(y, numeric), (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)


TABLES = [
    "sensor_messages",
    "anomaly_scores",
    "machine_registry",
    "machine_changes",
    "alert_thresholds",
    "training_readings",
    "maintenance_log",
]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = rows_of(con.execute(sql).fetchall())
    con.close()
    return out
