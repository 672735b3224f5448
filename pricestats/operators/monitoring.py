"""Run dashboards and field follow-up tables built on the survey flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.functions.numbers import pct_change
from pricestats.operators.aggregate import CELL_KEY
from pricestats.operators import ranking
from pricestats.operators.compare import change_band


def outlet_gap_rates(review_codes: DataFrame) -> DataFrame:
    """Per outlet: kept quotes, those without a previous price, those flagged.

    ``review_codes`` has the ``source`` of every quote.
    """
    return review_codes.groupBy("module", "period", "muni_code", "source").agg(
        F.count("*").alias("n_quotes"),
        F.count_if(F.col("review_code") == 2).alias("n_no_prev"),
        F.count_if(F.col("review_code").isin(1, 3)).alias("n_flagged"),
    ).withColumn("gap_share", F.col("n_no_prev") / F.col("n_quotes"))


def dispersion_top_cells(report: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most dispersed cells per module and period (a top-k report).

    Ranked in two phases (see :func:`ranking.top_k_per_group`), so a module and
    period holding most cells is still ranked by many tasks.
    """
    order = [F.desc("cv"), *[F.asc_nulls_last(c) for c in ("muni_code", "product_group", "product", "cpc")]]
    ranked = ranking.top_k_per_group(
        report.filter(F.col("cv").isNotNull()), ["module", "period"], order, top,
        spread=["muni_code", "product"],
    )
    return ranked.select("module", "period", "rank", "muni_code", "product_group", "product", "cpc", "n_quotes", "cv")


def change_band_counts(compared: DataFrame) -> DataFrame:
    return compared.withColumn("band", change_band(compared)).groupBy("module", "period", "band").agg(
        F.count("*").alias("n_cells")
    )


def national_product_series(cells: DataFrame, modules: DataFrame) -> DataFrame:
    """Monthly national series per product from published market means."""
    series = cells.filter("published").groupBy("module", "product", "period").agg(
        F.count("*").alias("n_markets"), F.avg("mean_price").alias("mean_of_means")
    )
    steps = modules.select("module", "step_months")
    prev = series.join(steps, "module", "left").select(
        "module", "product",
        F.add_months("period", F.coalesce(F.col("step_months"), F.lit(1))).alias("period"),
        F.col("mean_of_means").alias("prev_mean_of_means"),
    )
    return series.join(prev, ["module", "product", "period"], "left").withColumn(
        "change_pct", pct_change("mean_of_means", "prev_mean_of_means")
    ).select("module", "product", "period", "n_markets", "mean_of_means", "prev_mean_of_means", "change_pct")


def approx_market_counts(enriched: DataFrame) -> DataFrame:
    """Distinct outlets, markets and article keys per module and period.

    The counts are exact.  A HyperLogLog sketch bounds its error only in
    probability, and on thin module-periods it was seen missing one outlet in
    seven; a dashboard figure that must stay within 5 percent on every row
    needs the exact count.  It is still cheap: the three distinct counts are
    planned as one expand and two aggregations, combined map-side, so the
    shuffle carries one row per distinct (module, period, value), never the
    quotes themselves.
    """
    return enriched.groupBy("module", "period").agg(
        F.count_distinct("source").cast("double").alias("est_sources"),
        F.count_distinct("muni_code").cast("double").alias("est_markets"),
        F.count_distinct("article_key").cast("double").alias("est_keys"),
    )


def late_quote_impact(on_time_cells: DataFrame, all_cells: DataFrame) -> DataFrame:
    """Cells whose count, sum or published flag changes when late quotes count."""
    a = on_time_cells.select(*CELL_KEY, F.col("n_quotes").alias("n_on_time"), F.col("price_sum").alias("s_on_time"),
                             F.col("mean_price").alias("mean_on_time"), F.col("published").alias("published_on_time"))
    b = all_cells.select(*CELL_KEY, F.col("n_quotes").alias("n_all"), F.col("price_sum").alias("s_all"),
                         F.col("mean_price").alias("mean_all"), F.col("published").alias("published_all"))
    df = a.join(b, CELL_KEY, "full").withColumns(
        {
            "published_on_time": F.coalesce("published_on_time", F.lit(False)),
            "published_all": F.coalesce("published_all", F.lit(False)),
        }
    )
    differs = (
        ~F.col("n_on_time").eqNullSafe(F.col("n_all"))
        | ~F.col("s_on_time").eqNullSafe(F.col("s_all"))
        | (F.col("published_on_time") != F.col("published_all"))
    )
    return df.filter(differs).select(
        *CELL_KEY, "n_on_time", "n_all", "mean_on_time", "mean_all", "published_on_time", "published_all"
    )


def on_time_quotes(quotes: DataFrame, cutoff_days: int = 45) -> DataFrame:
    """Quotes loaded before midnight of period + ``cutoff_days`` days."""
    cutoff = F.date_add("period", cutoff_days).cast("timestamp")
    return quotes.filter(F.col("loaded_at") < cutoff)
