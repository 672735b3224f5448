"""Gap review: reviewed outliers without a previous price against the long
price history of the same series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestats.functions.numbers import pct_change
from pricestats.functions.text import col_of, utrim

# Incident codes whose outliers are not reviewed against history (compared
# exactly, so lower-case codes are reviewed).
SKIPPED_INCIDENTS = ["IA", "IN"]


def _number_or_text(c: Column) -> Column:
    """Integer part in plain digits when the text reads as a number, else the
    text; null gives '.'."""
    text = utrim(c)
    # Plain numbers are cut as text, so that none is too long or rounded; others, like 1e5, are computed.
    digits = F.regexp_extract(text, r"^[+-]?0*(\d+)(?:\.\d*)?$", 1)
    minus = F.when(text.startswith("-") & (digits != "0"), "-").otherwise("")
    computed = text.try_cast("decimal(38,10)").try_cast("bigint").cast("string")
    return F.coalesce(F.when(digits != "", F.concat(minus, digits)), computed, c, F.lit("."))


def series_id(muni_code, source, article, brand, registry, unit_spec) -> Column:
    """Price-series identifier: the six fields concatenated without separator,
    codes normalised as numbers, other nulls as '', then every space removed.
    Different series may share an identifier; the rule is kept as it is."""
    parts = [
        _number_or_text(col_of(muni_code)),
        F.coalesce(col_of(source), F.lit("")),
        F.coalesce(col_of(article), F.lit("")),
        F.coalesce(col_of(brand), F.lit("")),
        _number_or_text(col_of(registry)),
        F.coalesce(col_of(unit_spec), F.lit("")),
    ]
    return F.replace(F.concat(*parts), F.lit(" "), F.lit(""))


def _series_of(df: DataFrame) -> Column:
    return series_id("muni_code", "source", "article", "brand", "registry", "unit_spec")


def series_ids(history: DataFrame, outliers: DataFrame) -> DataFrame:
    return history.select(
        F.lit("price_history").alias("source_table"), "line_no", _series_of(history).alias("series_id")
    ).unionByName(
        outliers.select(
            F.lit("reviewed_outliers").alias("source_table"), "line_no", _series_of(outliers).alias("series_id")
        )
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def last_price_per_month(history: DataFrame) -> DataFrame:
    """Last price in file order per (module, series, month).

    Blank history rows and rows without month or price are dropped first.
    ``max_by`` over the line number is an aggregate, combined map-side.
    """
    rows = history.filter(
        ~(_blank("muni_code") & _blank("article") & _blank("registry") & _blank("unit_spec"))
        & F.col("month_price").isNotNull() & F.col("price_month").isNotNull()
    )
    return (
        rows.withColumn("series_id", _series_of(rows))
        .groupBy("module", "series_id", "price_month")
        .agg(F.max_by("month_price", "line_no").alias("price"))
    )


GAP_CANDIDATE_COLUMNS = [
    "line_no", "module", "period", "muni_code", "source", "article", "brand", "registry",
    "unit_spec", "incident", "current_price",
]


def gap_candidates(outliers: DataFrame, modules: DataFrame) -> DataFrame:
    """Outliers of modules with gap review, code 2, a current price and an
    incident other than exactly IA or IN (null kept)."""
    active = modules.filter("gap_review").select("module")
    return (
        outliers.join(active, "module", "left_semi")
        .filter(
            (F.col("review_code") == 2) & F.col("current_price").isNotNull()
            & ~F.coalesce(F.col("incident").isin(*SKIPPED_INCIDENTS), F.lit(False))
        )
        .select(*GAP_CANDIDATE_COLUMNS)
    )


GAP_REVIEW_COLUMNS = [
    "line_no", "module", "period", "series_id", "muni_code", "source", "article", "incident",
    "current_price", "ref_month", "ref_price", "change_pct",
]


def gap_review(candidates: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each candidate with every other month of its series' history.

    The history is long (one row per series and month), joined on the series
    with the month condition in the join, so candidates without history keep
    one row with null reference values.  A display pivot is separate.
    """
    c = candidates.withColumn("series_id", _series_of(candidates)).alias("c")
    h = monthly.select("module", "series_id", F.col("price_month").alias("ref_month"),
                       F.col("price").alias("ref_price")).alias("h")
    cond = (
        (F.col("c.module") == F.col("h.module")) & (F.col("c.series_id") == F.col("h.series_id"))
        & (F.col("h.ref_month") != F.col("c.period"))
    )
    return c.join(h, cond, "left").select(
        "c.line_no", "c.module", "c.period", "c.series_id", "c.muni_code", "c.source", "c.article",
        "c.incident", "c.current_price", "h.ref_month", "h.ref_price",
        pct_change("c.current_price", "h.ref_price").alias("change_pct"),
    )


WIDE_COLUMNS = GAP_REVIEW_COLUMNS[:9] + ["ref_months", "ref_prices", "changes"]


def gap_review_wide(candidates: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row per candidate, with aligned lists of months, prices and changes.

    All candidates of a module and period share one axis: every month of the
    module's history but their own, newest first.  The axis comes from an
    aggregate and each series' prices from a map by month, so the months need
    not be known before the query runs, as they would for a pivot.
    """
    axes = monthly.groupBy("module").agg(F.sort_array(F.collect_set("price_month"), asc=False).alias("_months"))
    prices = monthly.groupBy("module", "series_id").agg(F.map_from_entries(F.collect_list(F.struct("price_month", "price"))).alias("_prices"))
    rows = candidates.withColumn("series_id", _series_of(candidates)).join(axes, "module", "left").join(prices, ["module", "series_id"], "left")
    months = F.filter(F.coalesce("_months", F.array().cast("array<date>")), lambda m: m != F.col("period"))
    rows = rows.withColumn("ref_months", months).withColumn("ref_prices", F.transform("ref_months", lambda m: F.try_element_at("_prices", m)))
    return rows.withColumn("changes", F.transform("ref_prices", lambda p: pct_change("current_price", p))).select(*WIDE_COLUMNS)


def gap_review_lines(wide: DataFrame) -> DataFrame:
    """The wide review as comma-separated lines, each sheet's header first.

    Returns ``module, period, place, line``.  A sheet has a price and a change
    column for every month of its axis.
    """
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
    fixed = [c for c in WIDE_COLUMNS[:9] if c not in ("module", "period")]
    pairs = F.flatten(F.transform(F.arrays_zip("ref_prices", "changes"), lambda p: F.array(quoted(p["ref_prices"]), quoted(p["changes"]))))
    rows = wide.select("module", "period", F.col("line_no").alias("place"), F.array_join(F.concat(F.array(*[quoted(F.col(c)) for c in fixed]), pairs), ",").alias("line"))
    names = F.flatten(F.transform("axis", lambda m: F.array(quoted(F.concat(F.lit("price "), m.cast("string"))), quoted(F.concat(F.lit("change "), m.cast("string"))))))
    heads = wide.groupBy("module", "period").agg(F.first("ref_months").alias("axis")).select(
        "module", "period", F.lit(None).cast("bigint").alias("place"), F.array_join(F.concat(F.array(*[quoted(F.lit(c)) for c in fixed]), names), ",").alias("line")
    )
    return heads.union(rows)


#: What is told of the last earlier price.
REFERENCE = ["ref_month", "ref_price", "ref_source"]


def last_known_prices(quotes: DataFrame, clean: DataFrame, monthly: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each of ``quotes`` with the last earlier price of its series, from the clean quotes or the history.

    Quotes win over the history of the same date, and the largest row id wins among
    them.  All prices are dealt out by series once; a window then keeps the latest of
    the earlier dates.  Pass the same table as ``quotes`` and ``clean`` to look up all
    clean quotes: they are then dealt out only once as well.  ``carried`` names further
    columns of the quotes to keep.
    """
    series, own = ["module", "series_id"], ["row_id", "module", "period", "price"]
    priced = lambda df, asks: df.withColumns({"series_id": _series_of(df), "_quoted": F.lit(True), "_asks": F.lit(asks)})
    told = [*own, "series_id", "_quoted"]
    rows = priced(quotes, True).select(*told, "_asks", *[c for c in carried if c not in own], F.lit(quotes is clean).alias("_known"))
    others = monthly.select(
        F.lit(None).cast("bigint").alias("row_id"), "module", F.col("price_month").alias("period"), F.col("price").cast("double").alias("_price"),
        "series_id", F.lit(False).alias("_quoted"), F.lit(False).alias("_asks"), F.lit(True).alias("_known"),
    )
    rows = rows.withColumn("_price", F.col("price").cast("double"))
    if quotes is not clean:
        others = others.unionByName(priced(clean, False).withColumns({"_price": F.col("price").cast("double"), "_known": F.lit(True)}).select(*others.columns))
    earlier = Window.partitionBy(*series).orderBy(F.unix_date("period")).rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_known"), F.struct("period", "_quoted", "row_id", "_price"))).over(earlier)
    found = rows.unionByName(others, allowMissingColumns=True).withColumn("_last", last).filter("_asks")
    return found.select(
        "row_id", "module", "period", "series_id", "price", F.col("_last.period").alias("ref_month"), F.col("_last._price").alias("ref_price"),
        F.when(F.col("_last._quoted"), "quotes").when(~F.col("_last._quoted"), "history").alias("ref_source"),
        pct_change("price", "_last._price").alias("change_pct"), *[c for c in carried if c not in own],
    )
