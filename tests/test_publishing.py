"""Stored reports and catalogs, the price index and the impact of catalog updates."""

from __future__ import annotations

import csv
import datetime as dt
import math

from pyspark.sql import functions as F

from pricestats import jobs
from pricestats.operators import reports, review
from pricestats.plans.flow import SurveyFlow
from pricestats.sources.sinks import write_sheets
from pricestats.sources.tables import SurveyTables


def month(m, year=2026):
    return dt.date(year, m, 1)


def test_report_folders_hold_the_last_run_alone(spark, odd_dir, tmp_path):
    path = str(tmp_path / "reports")
    first = sorted(map(str, jobs.grouped_report_files(spark, odd_dir, path).collect()))
    assert first and sorted(map(str, jobs.grouped_report_files(spark, odd_dir, path).collect())) == first
    runs = list((tmp_path / "reports" / "municipal_prices").glob("run=*"))
    folders = {f.parent for f in runs[0].glob("module=*/period=*/folder=*/*.parquet")}
    groups = jobs.municipal_price_report(spark, odd_dir).select("module", "period", "product_group").distinct().count()
    assert len(runs) == 2 and len(folders) == groups


def test_price_index_chains_and_restarts(spark):
    rows = [
        ("m", "G", month(1), 10.0, None), ("m", "G", month(2), 20.0, 10.0), ("m", "G", month(2), 5.0, None),
        ("m", "G", month(3), 40.0, 20.0), ("m", "G", month(3), 5.0, 5.0), ("m", "G", month(5), 80.0, 40.0), ("m", "G", month(6), 7.0, None),
        ("q", "G", month(11, 2025), 1.0, None), ("q", "G", month(12, 2025), 9.0, None), ("q", "G", month(2), 3.0, 1.0),
    ]
    report = spark.createDataFrame(rows, "module string, product_group string, period date, mean_price double, prev_mean double")
    modules = spark.createDataFrame([("m", 1), ("q", 3)], "module string, step_months int")
    found = {(r.module, r.period): (r.n_matched, r.link, r.index_value) for r in reports.group_price_index(report, modules).collect()}
    want = {
        ("m", month(1)): (0, None, 100), ("m", month(2)): (1, 2, 200), ("m", month(3)): (2, math.sqrt(2), 200 * math.sqrt(2)),
        ("m", month(5)): (1, 2, 200), ("m", month(6)): (0, None, 100),
        ("q", month(11, 2025)): (0, None, 100), ("q", month(12, 2025)): (0, None, 100), ("q", month(2)): (1, 3, 300),
    }
    assert found.keys() == want.keys()
    for key, (n, link, index) in want.items():
        assert found[key][0] == n and math.isclose(found[key][2], index)
        assert found[key][1] is None if link is None else math.isclose(found[key][1], link)


def test_impact_equals_two_whole_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = SurveyTables(spark, folder)
    new = jobs.catalog_upsert(spark, folder)
    groups, products = new.select("article_key", "product_group").dropna(), new.select("article_key", "product").dropna()
    key = ["module", "period", "muni_code", "product_group", "product"]

    def cells(g, p):
        rows = SurveyFlow(t.price_quotes, t.survey_modules, t.municipalities, g, p).cells.collect()
        return {tuple(r[k] for k in key): (r.n_quotes, r.price_sum, r.published) for r in rows}

    before, after = cells(t.group_catalog, t.product_catalog), cells(groups, products)
    want = {k: (before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    found = {tuple(r[k] for k in key): r for r in jobs.catalog_update_impact(spark, folder).collect()}
    assert want and found.keys() == want.keys()
    for k, sides in want.items():
        for name, side in zip(("before", "after"), sides):
            n, total, published = side or (None, None, False)
            row = found[k]
            assert (row[f"n_{name}"], row[f"published_{name}"]) == (n, published)
            assert row[f"mean_{name}"] is None if n is None else math.isclose(row[f"mean_{name}"], float(total) / n)


def test_gap_review_sheets_have_two_columns_for_each_month(spark, tmp_path):
    candidates = [(i, "m", month(3), "5001", "Outlet", 'urea "50"', "B", "1", "U", None, 30.0) for i in (2, 1)]
    columns = "line_no bigint, module string, period date, muni_code string, source string, article string, brand string, registry string, unit_spec string, incident string, current_price double"
    df = spark.createDataFrame(candidates, columns)
    series = df.select(review._series_of(df)).first()[0]
    monthly = spark.createDataFrame([("m", series, month(1), 20.0), ("m", series, month(3), 1.0), ("m", "other", month(4), 9.0), ("n", series, month(2), 5.0)], "module string, series_id string, price_month date, price double")
    wide = review.gap_review_wide(df, monthly)
    assert [(r.ref_months, r.ref_prices, r.changes) for r in wide.collect()] == [([month(4), month(1)], [None, 20.0], [None, 50.0])] * 2
    write_sheets(review.gap_review_lines(wide), str(tmp_path / "sheets"))
    (file,) = (tmp_path / "sheets" / "module=m" / "period=2026-03-01").glob("*.txt")
    head, *rows = csv.reader(file.read_text().splitlines())
    assert head[-4:] == ["price 2026-04-01", "change 2026-04-01", "price 2026-01-01", "change 2026-01-01"]
    assert [r[0] for r in rows] == ["1", "2"] and rows[0][-4:] == ["", "", "20.0", "50.0"] and rows[0][4] == 'urea "50"'
