"""Helpers to run DuckDB statements over the Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "wattscope", "plans", "sql")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-7) -> str | None:
    """None when the two row multisets agree (floats within tol), else a short reason."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return f"{ra} vs {rb}"
                elif not math.isclose(va, vb, rel_tol=tol, abs_tol=tol):
                    return f"{ra} vs {rb}"
            elif va != vb:
                return f"{ra} vs {rb}"
    return None
