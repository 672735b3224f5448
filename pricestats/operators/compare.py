"""Comparison of cells with the same market and product one step earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestats.functions import numbers as N
from pricestats.functions.periods import previous_period

POOL_KEY = ["module", "period", "muni_code", "product"]


def pooled_previous(cells: DataFrame, modules: DataFrame) -> DataFrame:
    """Published cells pooled over groups, moved forward one module step.

    Row (module, period, muni_code, product) carries the exact sum and count of
    the published cells at ``period - step``; joining it on the current period
    gives the previous value without a window (a ``lag`` would jump over a
    missing period).
    """
    steps = modules.select("module", "step_months")
    return (
        cells.filter("published")
        .groupBy(*POOL_KEY)
        .agg(F.sum("price_sum").alias("prev_sum"), F.sum("n_quotes").alias("prev_n"))
        .join(steps, "module", "left")
        .select(
            "module",
            F.add_months("period", F.coalesce(F.col("step_months"), F.lit(1))).alias("period"),
            "muni_code", "product", "prev_sum", "prev_n",
        )
    )


def module_steps(modules: DataFrame) -> list[int]:
    """The distinct survey steps of the module table (a handful of settings)."""
    return sorted({(r[0] or 1) for r in modules.select("step_months").distinct().collect()})


def with_previous(cells: DataFrame, modules: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Cells with the previous published values pooled over groups, the
    current values pooled over groups, change and exact trend.

    ``history`` holds cells of earlier periods that are not in ``cells`` (by
    default none: ``cells`` covers every period at once).  Instead of a
    self-join, a window over (module, municipality, product) ordered by month
    number looks back exactly one module step with a range frame; a missing
    period gives an empty frame, never the period before it.  Each window
    partition holds one market-product series of cell rows, so its size is
    bounded by the number of periods, whatever the skew of the quotes.
    """
    steps = module_steps(modules)
    rows = cells.withColumn("_current", F.lit(True))
    if history is not None:
        extra = history.select(*cells.columns).withColumn("_current", F.lit(False))
        rows = rows.unionByName(extra)
    rows = rows.join(modules.select("module", "step_months"), "module", "left").withColumns(
        {
            "_step": F.coalesce(F.col("step_months"), F.lit(1)),
            "_month": F.year("period") * 12 + F.month("period"),
            "_pub_sum": F.when(F.col("published"), F.col("price_sum")),
            "_pub_n": F.when(F.col("published"), F.col("n_quotes")),
        }
    )
    series = Window.partitionBy("module", "muni_code", "product").orderBy("_month")
    same = series.rangeBetween(Window.currentRow, Window.currentRow)
    prev_sum, prev_n = F.lit(None), F.lit(None)
    for k in reversed(steps):
        back = series.rangeBetween(-k, -k)
        prev_sum = F.when(F.col("_step") == k, F.sum("_pub_sum").over(back)).otherwise(prev_sum)
        prev_n = F.when(F.col("_step") == k, F.sum("_pub_n").over(back)).otherwise(prev_n)
    out = rows.withColumns(
        {
            "prev_sum": prev_sum,
            "prev_n": prev_n,
            "pool_sum": F.sum("price_sum").over(same),
            "pool_n": F.sum("n_quotes").over(same),
        }
    ).filter("_current")
    return out.withColumns(
        {
            "prev_period": previous_period("period", "step_months"),
            "prev_mean": F.col("prev_sum").cast("double") / F.col("prev_n"),
            "trend": N.exact_trend("price_sum", "n_quotes", "prev_sum", "prev_n"),
        }
    ).withColumn("change_pct", N.pct_change("mean_price", "prev_mean")).drop(
        "_current", "_step", "_month", "_pub_sum", "_pub_n"
    )


def market_products(with_prev: DataFrame) -> DataFrame:
    """One row per (module, period, muni_code, product): all kept quotes pooled
    over groups (``cell_sum``, ``n_cell``) and the previous published pool."""
    return with_prev.groupBy(*POOL_KEY).agg(
        F.max("pool_sum").alias("cell_sum"), F.max("pool_n").alias("n_cell"),
        F.max("prev_sum").alias("prev_sum"), F.max("prev_n").alias("prev_n"),
    )


COMPARED_COLUMNS = [
    "module", "period", "muni_code", "product_group", "product", "cpc", "n_quotes",
    "mean_price", "prev_period", "prev_mean", "change_pct", "trend",
]


def compare_cells(cells: DataFrame, modules: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Published cells with previous mean, change and trend (internal columns kept)."""
    return with_previous(cells, modules, history).filter("published")


def compared_with_previous(with_prev: DataFrame) -> DataFrame:
    """Every cell, suppressed included, against the previous published cells."""
    return with_prev.select(
        "module", "period", "muni_code", "product_group", "product", "published", "n_quotes",
        "mean_price", F.col("prev_n").alias("prev_n_quotes"), "prev_mean", "change_pct", "trend",
    )


# Change bands of compared cells, using the review thresholds.
def change_band(compared: DataFrame) -> F.Column:
    num, den = N.change_terms("price_sum", "n_quotes", "prev_sum", "prev_n")
    return (
        F.when(F.col("prev_sum").isNull(), F.lit("no_previous"))
        .when(N.change_at_least(num, den, 100), F.lit("extreme"))
        .when(N.change_at_least(num, den, 25), F.lit("high"))
        .when(N.change_at_most(num, den, -25), F.lit("low"))
        .otherwise(F.lit("normal"))
    )
