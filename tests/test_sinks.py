"""Report sink: partition folders, publication order and partial reruns."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from pricestats.sources.sinks import write_report

SCHEMA = "module string, period date, product_group string, dept_name string, muni_name string, product string, v int"
P1, P2 = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


def test_report_is_partitioned_and_sorted(spark, tmp_path):
    rows = [
        ("m", P1, "FEEDS", "B", "y", "p2", 1),
        ("m", P1, "FEEDS", None, "x", "p1", 2),
        ("m", P1, "FEEDS", "A", "z", "p1", 3),
        ("m", P1, "TOOLS", "A", "x", "p1", 4),
        ("m", P2, "FEEDS", "A", "x", "p1", 5),
    ]
    path = str(tmp_path / "report")
    write_report(spark.createDataFrame(rows, SCHEMA), path)
    back = spark.read.parquet(path)
    assert back.count() == 5
    folder = tmp_path / "report" / "module=m" / "period=2026-03-01" / "product_group=FEEDS"
    files = sorted(folder.glob("*.parquet"))
    values = []
    for f in files:
        table = pq.read_table(f).to_pylist()
        keys = [((r["dept_name"] is None, r["dept_name"] or ""), r["muni_name"], r["product"]) for r in table]
        assert keys == sorted(keys)
        values += [r["v"] for r in table]
    assert sorted(values) == [1, 2, 3]


def test_rerun_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "report")
    first = [("m", P1, "FEEDS", "A", "x", "p", 1), ("m", P2, "FEEDS", "A", "x", "p", 2)]
    write_report(spark.createDataFrame(first, SCHEMA), path)
    write_report(spark.createDataFrame([("m", P2, "FEEDS", "A", "x", "p", 9)], SCHEMA), path)
    got = sorted(r.v for r in spark.read.parquet(path).collect())
    assert got == [1, 9]
