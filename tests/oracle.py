"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("contacts", "inv_loc", "terms", "po_hdr", "po_line", "po_hdr_notepad", "apinv_hdr",
          "payments", "payment_detail", "submissions", "staged_header", "staged_line",
          "vendor", "inventory_receipts_hdr", "apinv_details", "oe_hdr")


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def same(got, want) -> bool:
    """Equal values, where sums of fractions may differ in the last of the digits kept."""
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(same, got, want))
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1.5e-6)
    return got == want


def compare(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = [norm(r) for r in spark_df.collect()]
    want = [norm(r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same(g, w), f"row {i} differs:\n spark  {g!r}\n duckdb {w!r}"
