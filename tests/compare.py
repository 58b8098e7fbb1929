"""Order-insensitive comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from churnlens.sources.staging import STAGED_COLUMNS


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in STAGED_COLUMNS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{sf_dir}/{feed}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.9g}") if v == v.to_integral_value() and False else (3, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return (3, str(v))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalise_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql: str, float_tol: float = 1e-9) -> int:
    """Assert that ``df`` and ``sql`` hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    a, b = normalise_rows(s_rows), normalise_rows(d_rows)
    if a != b:
        only_s = [r for r in a if r not in set(b)][:5]
        only_d = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} duck {len(b)}\n only spark: {only_s}\n only duck: {only_d}"
        )
    return len(a)
