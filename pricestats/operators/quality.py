"""Quality checks: duplicates, dispersion and outlier review codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.functions import numbers as N

# A quote repeats another when all of these cleaned values are equal (nulls
# equal nulls, text compared exactly).
DUPLICATE_KEY = [
    "module", "period", "muni_code", "source", "informant", "cpc", "article", "brand",
    "registry", "unit_spec", "characteristic", "price",
]

def quote_digest() -> dict[str, Column]:
    """Two hashes, 128 bits in all, that tell duplicate keys apart in place of their texts.

    A hash passes over nulls, so which parts are null is hashed as well.
    """
    parts = [*[F.col(c).isNull() for c in DUPLICATE_KEY], *DUPLICATE_KEY]
    return {"_digest_1": F.xxhash64(*parts), "_digest_2": F.xxhash64(F.lit(1), *parts)}


DIGEST = ["_digest_1", "_digest_2"]


def with_digest(enriched: DataFrame) -> DataFrame:
    """``enriched`` with the digest columns, unless it has them already."""
    return enriched if set(DIGEST) <= set(enriched.columns) else enriched.withColumns(quote_digest())


# A market cell for dispersion and outlier checks.  Enriched quotes always have
# these values (the lookups require them), so plain equi-joins apply.
QUOTE_CELL = ["module", "period", "muni_code", "product"]


def mark_duplicates(enriched: DataFrame) -> DataFrame:
    """Every enriched quote with ``kept_row_id`` (smallest row id of its key
    group) and ``is_duplicate``.

    The smallest row id per key is an aggregate, combined map-side before the
    shuffle, so a key repeated on a large share of the rows does not pile up in
    one task.  Only keys with several rows are joined back, by their digest, with
    a plain equi-join that adaptive execution can split when one key is hot.
    """
    quotes = with_digest(enriched)
    firsts = quotes.groupBy(*DIGEST).agg(F.min("row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    joined = quotes.join(firsts.filter("_n > 1").drop("_n"), DIGEST, "left")
    return joined.withColumn("kept_row_id", F.coalesce("_first", "row_id")).select(
        *[c for c in enriched.columns if c not in DIGEST], "kept_row_id", (F.col("row_id") != F.col("kept_row_id")).alias("is_duplicate")
    )


def repeated_rows(enriched: DataFrame) -> DataFrame:
    """``row_id, kept_row_id`` of the duplicates alone, found without their other columns."""
    keys = with_digest(enriched).select("row_id", *DIGEST)
    firsts = keys.groupBy(*DIGEST).agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return keys.join(firsts, DIGEST).filter("row_id != kept_row_id").select("row_id", "kept_row_id").distinct()


# Columns of an enriched quote that are not fixed by its duplicate key.
PER_ROW_COLUMNS = ["row_id", "loaded_at"]


def kept_quotes(enriched: DataFrame, columns: Sequence[str] | None = None, *more: Column) -> DataFrame:
    """One quote per duplicate key: the row with the smallest row id.

    It has all columns of ``enriched``, or only ``columns``: then a digest stands for
    the texts of the duplicate key, which are far longer than what most steps need.
    ``more`` are aggregates over all copies of the quote.

    Every other column of an enriched quote except ``row_id`` and
    ``loaded_at`` is computed from the duplicate key (geography from the
    municipality, pack fields and article key from the key parts and module,
    group and product from the article key), so grouping by all of them forms
    the same groups as the key alone.  One hash aggregate then keeps the first
    row: ``min(row_id)`` and the ``loaded_at`` of that row are fixed-width
    buffers, combined map-side, so a key repeated on a large share of the rows
    is reduced before the shuffle and the quotes are read once.
    """
    wanted = enriched.columns if columns is None else list(dict.fromkeys(columns))
    carried = [c for c in wanted if c not in PER_ROW_COLUMNS]
    digest = [] if columns is None else DIGEST
    aggs = [F.min("row_id").alias("row_id")]
    if "loaded_at" in wanted:
        aggs.append(F.min_by("loaded_at", "row_id").alias("loaded_at"))
    kept = with_digest(enriched) if digest else enriched
    kept = kept.groupBy(*digest, *carried).agg(*aggs, *more)
    return kept.select(*wanted, *kept.columns[len(digest) + len(carried) + len(aggs) :])


def cv_expr(price="price"):
    """Coefficient of variation in percent; null below two values, 0 if all are equal."""
    p = F.col(price).cast("double")
    spread = F.when(F.min(p) == F.max(p), F.lit(0.0)).otherwise(F.stddev_samp(p) / F.avg(p) * 100.0)
    return F.when(F.count(p) >= 2, spread)


def quote_cell_stats(kept: DataFrame) -> DataFrame:
    """Count, exact sum and CV of kept quotes per (module, period, muni, product)."""
    return kept.groupBy(*QUOTE_CELL).agg(
        F.count("*").alias("n_cell"),
        F.sum("price").alias("cell_sum"),
        cv_expr().alias("cv"),
    )


def quote_cv_annotation(kept: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each kept quote with its cell's quote count and CV (no rows added).

    ``carried`` names further columns to keep.
    """
    stats = quote_cell_stats(kept)
    return kept.join(stats, QUOTE_CELL, "left").select(
        "row_id", "module", "period", "muni_code", "product", "n_cell", "cv", *carried
    )


DISPERSION_KEY = ["module", "period", "muni_code", "product_group", "product", "cpc"]


def cell_dispersion_report(kept: DataFrame) -> DataFrame:
    """Count, range, mean and CV of kept quotes per cell and CPC."""
    return kept.groupBy(*DISPERSION_KEY, "dept_name", "muni_name").agg(
        F.count("*").alias("n_quotes"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
        cv_expr().alias("cv"),
    ).select(
        "module", "period", "muni_code", "dept_name", "muni_name", "product_group", "product",
        "cpc", "n_quotes", "min_price", "max_price", "mean_price", "cv",
    )


def high_dispersion_alert(report: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Dispersion rows with CV strictly above ``threshold``; null CV never selected."""
    return report.filter(F.col("cv") > F.lit(float(threshold))).select(
        "module", "period", "muni_code", "product_group", "product", "cpc",
        "n_quotes", "mean_price", "cv",
    )


# Review thresholds, in percent of change of the cell mean against the previous
# published mean: at least EXTREME is code 3, at least HIGH or at most LOW is 1.
REVIEW_HIGH = 25
REVIEW_LOW = -25
REVIEW_EXTREME = 100


def review_code(num, den, prev_sum) -> F.Column:
    """2 without a previous mean; 3 if change >= 100; 1 if >= 25 or <= -25; else 0."""
    return (
        F.when(prev_sum.isNull(), F.lit(2))
        .when(N.change_at_least(num, den, REVIEW_EXTREME), F.lit(3))
        .when(N.change_at_least(num, den, REVIEW_HIGH) | N.change_at_most(num, den, REVIEW_LOW), F.lit(1))
        .otherwise(F.lit(0))
    ).cast("int")


def outlier_review_codes(kept: DataFrame, market_products: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each kept quote with its cell mean, previous published mean and review code.

    ``market_products`` has one row per (module, period, muni_code, product)
    with the pooled sums of the current quotes (``cell_sum``, ``n_cell``) and
    of the previous published cells (``prev_sum``, ``prev_n``).  The codes are
    decided once per market and product and joined to the quotes; adaptive
    execution broadcasts that table when it is small and splits a hot key
    otherwise.  ``carried`` names further columns of the quotes to keep.
    """
    num, den = N.change_terms("cell_sum", "n_cell", "prev_sum", "prev_n")
    cells = market_products.select(
        *QUOTE_CELL,
        (F.col("cell_sum").cast("double") / F.col("n_cell")).alias("cell_mean"),
        (F.col("prev_sum").cast("double") / F.col("prev_n")).alias("prev_mean"),
        review_code(num, den, F.col("prev_sum")).alias("review_code"),
    ).withColumn("change_pct", N.pct_change("cell_mean", "prev_mean"))
    return kept.join(cells, QUOTE_CELL, "left").select(
        "row_id", "module", "period", "muni_code", "product",
        "cell_mean", "prev_mean", "change_pct", "review_code", *carried,
    )
