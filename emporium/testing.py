"""Helpers to compare a Spark result with reference SQL run in DuckDB.

Both sides are brought to plain Python values (decimals and floats as
rounded floats, times as UTC text) and compared as multisets of rows, or as
lists when order matters.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

from pyspark.sql import DataFrame


def duckdb_over(folder: str):
    """A DuckDB connection with every ``<name>.parquet`` of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        f = float(v)
        return 0.0 if f == 0 else float(f"{f:.{digits}g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 10) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare_with_sql(df: DataFrame, con, sql: str, ordered: bool = False, digits: int = 10) -> tuple[bool, str]:
    """Run ``sql`` in DuckDB and compare its rows with ``df``'s."""
    got = normalized_rows(df.collect(), digits)
    want = normalized_rows(con.execute(sql).fetchall(), digits)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:5]
    only_want = [r for r in want if r not in gs][:5]
    return False, (
        f"spark {len(got)} rows, sql {len(want)} rows; only spark: {only_got}; only sql: {only_want}"
    )
