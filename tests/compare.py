"""Comparison of a Spark query result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "pm25_sheet",
    "station_payloads",
    "stored_readings",
    "stored_stations",
    "province_sheet",
    "region_sheet",
    "factory_type_sheet",
    "factory_area_sheet",
    "burned_area_sheet",
    "level_sheet",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), _key(x) if isinstance(x, tuple) else 0 if x is None else x) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _unmatched(left: list[tuple], right: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Rows of each side with no partner on the other, floats compared with a tolerance."""
    remaining = list(right)
    alone = []
    for row in left:
        for i, other in enumerate(remaining):
            if _close(row, other):
                del remaining[i]
                break
        else:
            alone.append(row)
    return alone, remaining


def differences(df: DataFrame, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark rows and the SQL rows (empty when equal).

    Rows are compared exactly except floating-point values, which may differ
    in the last digits with the order of summation.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if len(got) != len(want):
        problems.append(f"row count spark {len(got)} sql {len(want)}")
    gs, ws = set(got), set(want)
    only_got, only_want = _unmatched([r for r in got if r not in ws], [r for r in want if r not in gs])
    for r in only_got[:limit]:
        problems.append(f"only in spark: {r}")
    for r in only_want[:limit]:
        problems.append(f"only in sql:   {r}")
    return problems
