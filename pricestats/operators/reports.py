"""Publication tables: municipal prices, trend table, annex and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestats.functions import numbers as N
from pricestats.functions.text import last_comma_split


def report_groups(modules: DataFrame) -> DataFrame:
    """(module, product_group) pairs the module publishes."""
    return modules.select("module", F.explode("report_groups").alias("product_group")).distinct()


def group_selection(compared: DataFrame, modules: DataFrame) -> DataFrame:
    """Compared cells per module, period and group, with whether it is reported."""
    counts = compared.groupBy("module", "period", "product_group").agg(F.count("*").alias("n_cells"))
    listed = report_groups(modules).withColumn("reported", F.lit(True))
    return counts.join(listed, ["module", "product_group"], "left").select(
        "module", "period", "product_group",
        F.coalesce(F.col("reported"), F.lit(False)).alias("reported"), "n_cells",
    )


def market_label(muni_name, dept_name) -> F.Column:
    """'Municipality (Department)'; null when either name is null."""
    return F.concat(F.col(muni_name), F.lit(" ("), F.col(dept_name), F.lit(")"))


def reported_cells(compared: DataFrame, modules: DataFrame, municipalities=None) -> DataFrame:
    """Compared cells of reported groups, with market label and coverage.

    Coverage (markets per product within its group) is a window count over
    published cells; a window partition is one product's markets in one
    period, bounded by the number of municipalities.
    """
    df = compared.join(report_groups(modules), ["module", "product_group"], "left_semi")
    markets = Window.partitionBy("module", "period", "product_group", "product")
    return df.withColumn("coverage", F.count("*").over(markets)).withColumns(
        {
            "market": market_label("muni_name", "dept_name"),
            "dept_code": F.coalesce(F.col("dept_code"), F.substring("muni_code", 1, 2)),
        }
    )


MUNICIPAL_COLUMNS = [
    "module", "period", "dept_code", "dept_name", "muni_code", "muni_name", "market", "cpc",
    "product_group", "product", "prev_mean", "mean_price", "change_pct", "coverage", "trend",
]


def municipal_price_report(reported: DataFrame) -> DataFrame:
    return reported.select(*MUNICIPAL_COLUMNS)


def _trend_counts():
    t = F.col("trend")
    return [
        F.count_if(t == N.TREND_UP).alias("n_up"),
        F.count_if(t == N.TREND_DOWN).alias("n_down"),
        F.count_if(t == N.TREND_STABLE).alias("n_stable"),
        F.count_if(t == N.TREND_NONE).alias("n_nd"),
    ]


def trend_table(reported: DataFrame) -> DataFrame:
    """Markets per product by trend, with their total."""
    return reported.groupBy("module", "period", "product_group", "product").agg(*_trend_counts()).withColumn(
        "n_total", F.col("n_up") + F.col("n_down") + F.col("n_stable") + F.col("n_nd")
    )


def annex_report(reported: DataFrame) -> DataFrame:
    name, presentation = last_comma_split("product")
    return reported.select(
        "module", "period", "muni_code", "product_group", "cpc",
        name.alias("product_name"), presentation.alias("presentation"),
        "prev_mean", "mean_price", "change_pct", "coverage", "trend", "market", "product",
    )


def publication_summary(reported: DataFrame) -> DataFrame:
    """Per group, CPC and product: markets up, down, stable, without data, and
    the lowest and highest market mean, in one aggregation."""
    return reported.groupBy("module", "period", "product_group", "cpc", "product").agg(
        *_trend_counts(),
        F.min("mean_price").alias("min_mean"),
        F.max("mean_price").alias("max_mean"),
    )


def product_name_split(product_catalog: DataFrame) -> DataFrame:
    products = product_catalog.select("product").filter(F.col("product").isNotNull()).distinct()
    name, presentation = last_comma_split("product")
    return products.select("product", name.alias("product_name"), presentation.alias("presentation"))


REPORT_ORDER = ["dept_name", "muni_name", "product", "muni_code"]


def group_price_index(report: DataFrame, modules: DataFrame) -> DataFrame:
    """A chained price index per product group, 100 where a chain starts.

    A link is the geometric mean of the price changes of all markets priced in
    both periods.  The index is the running product of the links along the
    survey steps; it starts again at 100 where a period has no link.  Logarithms
    turn the product into a window sum over one row for each period.
    """
    link = F.exp(F.avg(F.ln(F.col("mean_price") / F.col("prev_mean"))))
    links = report.groupBy("module", "product_group", "period").agg(F.count("prev_mean").alias("n_matched"), link.alias("link"))
    links = links.join(modules.select("module", F.coalesce("step_months", F.lit(1)).alias("_step")), "module", "left")
    links = links.withColumn("_month", F.year("period") * 12 + F.month("period"))
    # Periods that follow each other by whole steps.
    series = Window.partitionBy("module", "product_group", F.col("_month") % F.col("_step")).orderBy("_month")
    follows = F.coalesce(F.lag("_month").over(series) == F.col("_month") - F.col("_step"), F.lit(False))
    links = links.withColumn("_starts", (F.col("link").isNull() | ~follows).cast("int")).withColumn("_chain", F.sum("_starts").over(series))
    chain = Window.partitionBy("module", "product_group", F.col("_month") % F.col("_step"), "_chain").orderBy("_month")
    index = 100 * F.exp(F.sum(F.coalesce(F.ln("link"), F.lit(0.0))).over(chain))
    return links.select("module", "product_group", "period", "n_matched", "link", index.alias("index_value"))
