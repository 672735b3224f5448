"""Catalog upkeep: derive lookups from the catalog master, merge updates and
measure how well the catalogs cover the quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestats.functions.text import upper_trim, utrim
from pricestats.operators import ranking


def short_key(long_key: str | Column) -> Column:
    """Trimmed, upper-cased key cut after the first '_'-part holding a '|'.

    The parts up to and including the first part containing '|' are kept; a
    key without '|' is kept whole.
    """
    k = upper_trim(long_key)
    return F.when(F.instr(k, "|") > 0, F.regexp_extract(k, r"^[^|]*\|[^_]*", 0)).otherwise(k)


def short_keys(master: DataFrame) -> DataFrame:
    return master.filter(F.col("long_key").isNotNull()).select(
        "line_no", short_key("long_key").alias("short_key")
    )


def catalog_derivation(master: DataFrame) -> DataFrame:
    """One entry per short key; group and product from its first master row.

    ``min_by`` over the line number picks the first row in one aggregate; a
    null value on that row stays null.
    """
    rows = master.filter(F.col("long_key").isNotNull()).withColumn("short_key", short_key("long_key"))
    first = F.min_by(F.struct(utrim("product_group").alias("g"), utrim("product").alias("p")), F.col("line_no"))
    return rows.groupBy("short_key").agg(first.alias("f"), F.count("*").alias("n_rows")).select(
        "short_key", F.col("f.g").alias("product_group"), F.col("f.p").alias("product"), "n_rows"
    )


def clean_updates(updates: DataFrame) -> DataFrame:
    """Update rows with a usable key: trimmed and upper-cased, blanks dropped."""
    return (
        updates.withColumn("article_key", upper_trim("article_key"))
        .filter(F.col("article_key").isNotNull() & (F.col("article_key") != ""))
        .withColumn("published_name", utrim("published_name"))
    )


def latest_updates(updates: DataFrame, modules: DataFrame) -> DataFrame:
    """The last update (largest line number) per key, with its module's first
    reported group."""
    last = F.max_by(F.struct("module", "published_name"), F.col("line_no"))
    per_key = clean_updates(updates).groupBy("article_key").agg(last.alias("u")).select(
        "article_key", "u.module", "u.published_name"
    )
    first_group = modules.select("module", F.element_at("report_groups", 1).alias("group"))
    return per_key.join(first_group, "module", "left")


def catalog_upsert(groups: DataFrame, products: DataFrame, updates: DataFrame, modules: DataFrame) -> DataFrame:
    """Both catalogs with updates applied: updates override existing entries."""
    latest = latest_updates(updates, modules).select(
        "article_key", F.col("group").alias("u_group"), F.col("published_name").alias("u_product"),
        F.lit(True).alias("_updated"),
    )
    merged = (
        groups.select("article_key", "product_group")
        .join(products.select("article_key", "product"), "article_key", "full")
        .join(latest, "article_key", "full")
    )
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return merged.select(
        "article_key",
        F.when(updated, F.col("u_group")).otherwise(F.col("product_group")).alias("product_group"),
        F.when(updated, F.col("u_product")).otherwise(F.col("product")).alias("product"),
        F.when(updated, F.lit("update")).otherwise(F.lit("existing")).alias("origin"),
    )


def key_values(entries: DataFrame) -> dict[str, DataFrame]:
    """Merged entries as the two catalogs; a key without a value is absent from that catalog."""
    return {
        "group_catalog": entries.select("article_key", "product_group").filter("product_group IS NOT NULL"),
        "product_catalog": entries.select("article_key", "product").filter("product IS NOT NULL"),
    }


SIDES = ["before", "after"]


def update_impact(quotes: DataFrame, groups: DataFrame, products: DataFrame, updated: DataFrame, modules: DataFrame) -> DataFrame:
    """Market cells that differ when ``updated`` entries replace both catalogs.

    ``quotes`` are clean quotes with a known municipality, once each.  A quote
    finds its group and product before and after in one lookup, and is counted
    for both sides in one aggregation, so the quotes are read once.
    """
    old = updated.select("article_key", F.col("product_group").alias("group_after"), F.col("product").alias("product_after"))
    old = old.join(groups.select("article_key", F.col("product_group").alias("group_before")), "article_key", "left")
    lookup = old.join(products.select("article_key", F.col("product").alias("product_before")), "article_key", "left")
    side = lambda s: F.struct(F.col(f"group_{s}").alias("product_group"), F.col(f"product_{s}").alias("product"), *[F.lit(int(s == o)).alias(o) for o in SIDES])
    both = F.explode(F.array(*map(side, SIDES)))
    found = quotes.join(lookup, "article_key").select("module", "period", "muni_code", "price", both.alias("s")).filter("s.product_group IS NOT NULL AND s.product IS NOT NULL")
    cells = found.groupBy("module", "period", "muni_code", "s.product_group", "s.product").agg(
        *[F.nullif(F.sum(f"s.{s}"), F.lit(0)).alias(f"n_{s}") for s in SIDES],
        *[F.sum(F.when(F.col(f"s.{s}") == 1, F.col("price"))).alias(f"sum_{s}") for s in SIDES],
    ).join(modules.select("module", "min_n"), "module", "left")
    published = {f"published_{s}": F.coalesce(F.col(f"n_{s}") >= F.col("min_n"), F.lit(False)) for s in SIDES}
    means = {f"mean_{s}": F.col(f"sum_{s}").cast("double") / F.col(f"n_{s}") for s in SIDES}
    changed = ~F.col("n_before").eqNullSafe(F.col("n_after")) | ~F.col("sum_before").eqNullSafe(F.col("sum_after"))
    return cells.filter(changed).withColumns(means | published).select(
        "module", "period", "muni_code", "product_group", "product", *[f"{c}_{s}" for c in ("n", "mean", "published") for s in SIDES]
    )


def catalog_overlap(updates: DataFrame, products: DataFrame) -> DataFrame:
    keys = clean_updates(updates).select("module", "article_key").distinct()
    known = products.select("article_key").distinct().withColumn("_known", F.lit(True))
    return keys.join(known, "article_key", "left").groupBy("module").agg(
        F.count("*").alias("n_keys"), F.count_if(F.col("_known").isNotNull()).alias("n_overlap")
    )


def _catalog_flags(clean: DataFrame, groups: DataFrame, products: DataFrame) -> DataFrame:
    g = groups.select("article_key", F.lit(True).alias("_g"))
    p = products.select("article_key", F.lit(True).alias("_p"))
    return clean.join(g, "article_key", "left").join(p, "article_key", "left").withColumns(
        {"no_group": F.col("_g").isNull(), "no_product": F.col("_p").isNull()}
    )


def catalog_coverage(clean: DataFrame, groups: DataFrame, products: DataFrame) -> DataFrame:
    """Per module and period: quotes and distinct keys each catalog misses.

    Keys are first reduced to one row per (module, period, key) with their
    quote counts, so the distinct counts are plain counts of that aggregate.
    """
    flagged = _catalog_flags(clean, groups, products)
    per_key = flagged.groupBy("module", "period", "article_key", "no_group", "no_product").agg(
        F.count("*").alias("n")
    )
    return per_key.groupBy("module", "period").agg(
        F.sum("n").alias("n_quotes"),
        F.sum(F.when(F.col("no_group"), F.col("n")).otherwise(0)).alias("no_group"),
        F.sum(F.when(F.col("no_product"), F.col("n")).otherwise(0)).alias("no_product"),
        F.count("*").alias("keys"),
        F.count_if("no_group").alias("keys_no_group"),
        F.count_if("no_product").alias("keys_no_product"),
    )


def top_missing_article_keys(clean: DataFrame, groups: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys per module most often missing a catalog (a top-k report).

    Missing quotes are aggregated per (module, key) first; the ranking then
    runs over one row per key, in two phases so a large module is not ranked
    by one task.
    """
    flagged = _catalog_flags(clean, groups, products).filter(
        F.col("article_key").isNotNull() & (F.col("no_group") | F.col("no_product"))
    )
    per_key = flagged.groupBy("module", "article_key").agg(
        F.count("*").alias("n_quotes"), F.countDistinct("period").alias("n_periods")
    )
    ranked = ranking.top_k_per_group(
        per_key, ["module"], [F.desc("n_quotes"), F.asc("article_key")], top, spread=["article_key"]
    )
    return ranked.select("module", "rank", "article_key", "n_quotes", "n_periods")
