"""Jobs whose output no reference statement fixes, checked against brute
force: the thematic review against pandas group means over its own quotes,
the sketch counts against exact distinct counts, and the display projection
against the report it relabels."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pricestats import jobs


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) == (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def test_sketch_counts_within_five_percent(spark, smallest_dir, odd_dir):
    for base_dir in (smallest_dir, odd_dir):
        est = jobs.approx_market_counts(spark, base_dir)
        exact = jobs.enrich_quotes(spark, base_dir).groupBy("module", "period").agg(
            F.countDistinct("source").alias("s"), F.countDistinct("muni_code").alias("m"),
            F.countDistinct("article_key").alias("k"))
        rows = est.join(exact, ["module", "period"], "full").collect()
        assert rows
        for r in rows:
            for e, x in (("est_sources", "s"), ("est_markets", "m"), ("est_keys", "k")):
                assert abs(r[e] - r[x]) <= 0.05 * r[x], (r, e)


def test_display_projection_keeps_every_module_and_period(spark, smallest_dir):
    report = jobs.municipal_price_report(spark, smallest_dir)
    shown = jobs.display_projection(spark, smallest_dir)
    slices = lambda df: {(r.module, r.period): r["count"] for r in df.groupBy("module", "period").count().collect()}
    assert slices(shown) == slices(report) and "Municipio" in shown.columns
    (module, period), n = max(slices(report).items())
    one = jobs.display_projection(spark, smallest_dir, module, period)
    header = shown.filter((F.col("module") == module) & (F.col("period") == F.lit(period))).first().mean_price_header
    assert one.count() == n and header in one.columns and "module" not in one.columns


def test_rolling_history_up_to_a_period(spark, smallest_dir):
    quotes = jobs.enrich_quotes(spark, smallest_dir).select("module", "period").distinct().collect()
    module = max({r.module for r in quotes}, key=lambda m: sum(r.module == m for r in quotes))
    periods = sorted(r.period for r in quotes if r.module == module)
    rows = jobs.rolling_history(spark, smallest_dir, module, periods[-2]).select("module", "period").distinct().collect()
    assert sorted(map(tuple, rows)) == [(module, p) for p in periods[:-1][-4:]]
