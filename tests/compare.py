"""Helpers that compare a Spark result with a DuckDB result as multisets of rows.

Rows are sorted on a coarse form of their values and then compared field by
field, doubles with a relative tolerance, because sums of doubles depend on
the order in which a distributed aggregate adds them.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("reading_history", "api_responses", "stations", "aqi_bands")
REL_TOL = 1e-9


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def mismatches(a: list[tuple], b: list[tuple], limit: int = 5) -> list[str]:
    """Descriptions of the first rows that differ; empty when the results agree."""
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [f"row counts {len(a)} != {len(b)}", f"spark-only {list(sa - sb)[:limit]}", f"sql-only {list(sb - sa)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y)):
            out.append(f"spark {x}\n  sql {y}")
            if len(out) >= limit:
                break
    return out
