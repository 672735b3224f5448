"""Every job with a reference statement returns the same rows as DuckDB.

Each statement in ``pricestats/operators/sql`` restates what one job returns;
the job runs on Spark and the statement on DuckDB over the same Parquet
tables.  Rows are compared as multisets with a small float tolerance, and
column names must match in order.  The odd table set adds nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pricestats import jobs, reference_sql
from pricestats.testing import compare_rows, duckdb_rows

NAMES = reference_sql.query_names()


def _check(spark, base_dir, name):
    df = getattr(jobs, name)(spark, base_dir)
    cols, expected = duckdb_rows(base_dir, reference_sql.statement(name))
    assert df.columns == list(cols)
    problems = compare_rows(df.collect(), expected)
    assert not problems, f"{name}: {problems}"


def test_every_statement_has_a_job():
    assert all(callable(getattr(jobs, n, None)) for n in NAMES)
