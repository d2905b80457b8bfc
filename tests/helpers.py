"""Test helpers: DuckDB views over the input tables and order-insensitive row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("access_log", "access_lines", "meter_readings", "meter_lines", "log_manifest")


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1', 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v)) if isinstance(v, decimal.Decimal) else (2, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, datetime.date):
        return (5, v.isoformat())
    if isinstance(v, dict):
        return (6, tuple(_norm(x) for x in v.values()))
    if isinstance(v, (tuple, list)):
        return (6, tuple(_norm(x) for x in v))
    return (7, str(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    """Spark's rows equal DuckDB's rows (as multisets, or in order when ``ordered``)."""
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        w = [tuple(_norm(x) for x in r) for r in want]
        assert g == w, first_difference(g, w)
        return
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    assert g == w, first_difference(g, w)


def first_difference(g, w) -> str:
    for i, (a, b) in enumerate(zip(g, w)):
        if a != b:
            return f"row {i}: spark {a} != duckdb {b}"
    return f"lengths {len(g)} != {len(w)}"
