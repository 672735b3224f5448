"""Cell averages, modal CPC and the disclosure rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A published statistic is one (module, period, municipality, group, product).
CELL_KEY = ["module", "period", "muni_code", "product_group", "product"]
GEO_COLUMNS = ["dept_code", "dept_name", "muni_name"]

CELL_COLUMNS = [
    "module", "period", "muni_code", "dept_code", "dept_name", "muni_name", "product_group",
    "product", "cpc", "n_quotes", "price_sum", "mean_price", "min_price", "max_price", "published",
]


def modal_cpc(kept: DataFrame, by: tuple[str, ...] = ("module", "period", "product")) -> DataFrame:
    """Most frequent non-null CPC per product; ties go to the smallest code.

    Counting per (product, cpc) is an aggregate; the choice is a second
    aggregate over those counts with the ordering (count desc, cpc asc) as a
    struct, so no window sorts the quotes.
    """
    counts = kept.filter(F.col("cpc").isNotNull()).groupBy(*by, "cpc").agg(F.count("*").alias("n"))
    best = F.min_by(F.struct("cpc", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("cpc")))
    return counts.groupBy(*by).agg(best.alias("b")).select(*by, "b.cpc", F.col("b.n").alias("n_quotes"))


def cell_averages(kept: DataFrame, modules: DataFrame, geography: DataFrame | None = None) -> DataFrame:
    """Per cell: count, exact sum, mean, range, modal CPC and published flag.

    The names of department and municipality come from the quotes or, if
    ``geography`` is given, from it: then the quotes needn't carry them.

    One chain, no branch that re-reads the quotes:

    1. quotes are brought together by (module, period, product), the only
       exchange: most cells have few quotes, so aggregating them first would
       move nearly as many rows, and twice;
    2. they are aggregated per cell and CPC;
    3. the modal CPC of each product is found with windows over those
       aggregated rows (at most markets x groups x codes per product and
       period), partitioned by product;
    4. the rows are re-aggregated per cell.
    """
    names = GEO_COLUMNS if geography is None else []
    quotes = kept.select(*CELL_KEY, *names, "cpc", "price").repartition("module", "period", "product")
    fine = quotes.groupBy(*CELL_KEY, *names, "cpc").agg(
        F.count("*").alias("n"),
        F.sum("price").alias("s"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    by_product = Window.partitionBy("module", "period", "product")
    same_cpc = by_product.orderBy("cpc").rangeBetween(Window.currentRow, Window.currentRow)
    fine = fine.withColumn("cpc_n", F.when(F.col("cpc").isNotNull(), F.sum("n").over(same_cpc)))
    ranked = by_product.orderBy(F.desc_nulls_last("cpc_n"), F.asc_nulls_last("cpc"))
    fine = fine.withColumn("modal_cpc", F.first("cpc").over(ranked))
    # The modal CPC is one value per product, so it joins the grouping key
    # rather than being aggregated: every buffer stays fixed-width and the
    # step runs as a hash aggregate.
    cells = fine.groupBy(*CELL_KEY, *names, F.col("modal_cpc").alias("cpc")).agg(
        F.sum("n").alias("n_quotes"),
        F.sum("s").cast("decimal(28,4)").alias("price_sum"),
        F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"),
    )
    if geography is not None:
        cells = cells.join(geography, "muni_code", "left")
    min_n = modules.select("module", "min_n")
    return cells.join(min_n, "module", "left").select(
        *CELL_COLUMNS[:8], "cpc", "n_quotes", "price_sum",
        (F.col("price_sum").cast("double") / F.col("n_quotes")).alias("mean_price"),
        "min_price", "max_price",
        F.coalesce(F.col("n_quotes") >= F.col("min_n"), F.lit(False)).alias("published"),
    )


LISTING_COLUMNS = [
    "listing", "module", "period", "dept_name", "muni_code", "muni_name", "cpc", "product",
    "product_group", "n_sources", "n_articles", "mean_price",
]


def disclosure_listings(cells: DataFrame) -> DataFrame:
    """Published and suppressed cells, tagged.  Both counts are quote counts."""
    return cells.select(
        F.when(F.col("published"), F.lit("published")).otherwise(F.lit("suppressed")).alias("listing"),
        "module", "period", "dept_name", "muni_code", "muni_name", "cpc", "product",
        "product_group",
        F.col("n_quotes").alias("n_sources"), F.col("n_quotes").alias("n_articles"), "mean_price",
    )


def split_published(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The disclosure split as two filters of one tagged frame."""
    return cells.filter("published"), cells.filter("NOT published")
