"""Follow-up lists and the publication of all reports, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from pricestats.operators import disclosure, dropped, review, run_status


def month(m, year=2026):
    return dt.date(year, m, 1)


MODULES = "module string, step_months int, min_n int, report_groups array<string>"


def test_an_outlet_under_two_spellings_counts_once(spark):
    rows = [("A", " shop ", 1), ("A", "SHOP", 3), ("B", "shop", 1), ("B", "shóp", 1), ("C", None, 1), ("C", "  ", 1), ("D", "x", 1)]
    kept = spark.createDataFrame([("m", month(1), "05001", "G", p, s, n * 10.0) for p, s, n in rows], "module string, period date, muni_code string, product_group string, product string, source string, price double")
    modules = spark.createDataFrame([("m", 1, 2, ["G"])], MODULES)
    found = {r["product"]: (r.n_quotes, r.outlets, r.mean_price) for r in disclosure.disclosure_audit(kept, modules).collect()}
    assert found == {"A": (2, ["SHOP"], 20.0), "C": (2, [""], 10.0)}  # B has two outlets, D is suppressed
    assert disclosure.disclosure_audit(kept, spark.createDataFrame([("m", 1, 2, ["H"])], MODULES)).count() == 0


def test_dropped_markets_tell_the_cause(spark):
    cell = lambda p, product, n, published=True, group="G": ("m", p, "05001", group, product, n, n * 10.0, published)
    cells = [cell(month(1), x, 2) for x in ("kept", "few", "refused", "gone")] + [cell(month(1), "kept", 4, group="H")]
    cells += [cell(month(3), "kept", 2, group="H"), cell(month(3), "few", 1, False), cell(month(2), "gone", 5), cell(month(5), "new", 2)]
    cells = spark.createDataFrame(cells, "module string, period date, muni_code string, product_group string, product string, n_quotes long, price_sum double, published boolean")
    refused = spark.createDataFrame([("m", month(3), "05001", p) for p in ("refused", "refused", "few")], "module string, period date, muni_code string, product string")
    surveyed = spark.createDataFrame([("m", month(3)), ("m", month(1))], "module string, period date")
    lost = dropped.dropped_markets(cells, refused, surveyed, spark.createDataFrame([("m", 2, 2, ["G"])], MODULES)).collect()
    assert {r["product"]: (r.prev_period, r.prev_n_quotes, r.n_kept, r.n_rejected, r.cause) for r in lost} == {
        "few": (month(1), 2, 1, 1, "suppressed"), "refused": (month(1), 2, 0, 2, "rejected"), "gone": (month(1), 2, 0, 0, "absent")
    }


def test_last_known_price_is_the_latest_earlier_one(spark):
    columns = "row_id long, module string, period date, muni_code string, source string, article string, brand string, registry string, unit_spec string, price double"
    quote = lambda i, p, price, article="urea": (i, "m", p, "05001", "Shop", article, None, "12", "kg", price)
    clean = spark.createDataFrame([quote(1, month(1), 5.0), quote(2, month(1), 7.0), quote(3, month(4), 14.0), quote(4, month(4), 9.0), quote(5, month(4), 1.0, "lime")], columns)
    series = clean.select(review._series_of(clean)).first()[0]
    prices = [("m", series, month(1), 100.0), ("m", series, month(12, 2025), 3.0), ("m", series, month(6), 9.0), ("n", series, month(2), 8.0)]
    monthly = spark.createDataFrame(prices, "module string, series_id string, price_month date, price double")
    rows = lambda monthly: {r.row_id: (r.ref_month, r.ref_price, r.ref_source, r.change_pct) for r in review.last_known_prices(clean, clean, monthly).collect()}
    none = (None,) * 4
    old = (month(12, 2025), 3.0, "history")
    found = rows(monthly)
    assert found[3] == (month(1), 7.0, "quotes", 100.0) and found[4][:3] == (month(1), 7.0, "quotes") and found[5] == none
    assert found[1][:3] == found[2][:3] == old
    free = rows(spark.createDataFrame([("m", series, month(3), 0.0)], monthly.schema))
    assert free[3] == (month(3), 0.0, "history", None) and free[1] == none


def test_runs_before_the_latest_complete_one_are_replaced(spark):
    stages = {s: 0 for s in run_status.REQUIRED_STAGES}
    log, entry = [], 0
    for run, counts in [(1, stages), (2, {"clean": 4}), (3, stages | {"clean": 3, "enriched": 3, "checked": 3}), (4, stages | {"clean": 9}), (5, {"clean": None})]:
        for stage, n in counts.items():
            log.append((entry := entry + 1, run, "m", month(1), stage, n))
    log.append((entry + 1, 9, "q", month(1), "clean", 2))
    log = spark.createDataFrame(log, "entry_id long, run_id long, module string, period date, stage string, n_rows long")
    found = {r.run_id: (r.complete, r.replaced, r.n_rows) for r in run_status.replaced_runs(log).collect()}
    assert found == {1: (True, True, 0), 2: (False, True, 4), 3: (True, False, 9), 4: (False, False, 9), 5: (False, False, 0), 9: (False, False, 2)}
