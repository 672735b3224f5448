"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = [
    "price_quotes", "municipalities", "group_catalog", "product_catalog", "survey_modules",
    "price_history", "reviewed_outliers", "catalog_master", "catalog_updates", "parity_cells",
    "workbook_rows", "run_stage_log",
]


def duckdb_rows(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (v is None, "float", round(v, 6))
                 for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_rows(spark_rows, ref_rows, rel=1e-9):
    """Multiset comparison with a float tolerance; returns a list of problems."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"first difference: {a} vs {b}")
            break
    return problems
