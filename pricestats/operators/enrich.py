"""Lookups of geography, product group and published product.

The three lookups run in a fixed order so that each unmatched quote carries the
first lookup it failed.  The lookup tables are dimensions: one row per
municipality or per catalog key, fixed in size while quotes grow.  They are
joined without hints, so the planner broadcasts them when their measured size
is under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.functions.text import pad_code

GEOGRAPHY = "geography"
GROUP = "group"
PRODUCT = "product"

ENRICHED_COLUMNS = [
    "row_id", "module", "period", "muni_code", "dept_code", "dept_name", "muni_name",
    "source", "informant", "cpc", "article", "brand", "registry", "unit_spec",
    "characteristic", "pack", "unit", "qty", "article_key", "product_group", "product", "price",
]


def geography_lookup(municipalities: DataFrame) -> DataFrame:
    """One row per padded municipality code.

    When two raw codes pad to the same value, the row with the smaller raw code
    (code-point order) is used.
    """
    geo = municipalities.select(
        pad_code("muni_code").alias("code"), "muni_code", "dept_code", "dept_name", "muni_name"
    ).filter(F.col("code").isNotNull())
    picked = F.min_by(F.struct("dept_code", "dept_name", "muni_name"), F.col("muni_code"))
    return (
        geo.groupBy("code").agg(picked.alias("g"))
        .select(F.col("code").alias("muni_code"), "g.dept_code", "g.dept_name", "g.muni_name")
    )


def match_lookups(
    clean: DataFrame, municipalities: DataFrame, group_catalog: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Clean quotes with lookup values and ``unmatched_reason`` (null when all match)."""
    geo = geography_lookup(municipalities).withColumn("_geo", F.lit(True))
    groups = group_catalog.select("article_key", "product_group", F.lit(True).alias("_grp"))
    products = product_catalog.select("article_key", "product", F.lit(True).alias("_prd"))
    df = (
        clean.join(geo, "muni_code", "left")
        .join(groups, "article_key", "left")
        .join(products, "article_key", "left")
    )
    reason = (
        F.when(F.col("_geo").isNull(), F.lit(GEOGRAPHY))
        .when(F.col("_grp").isNull(), F.lit(GROUP))
        .when(F.col("_prd").isNull(), F.lit(PRODUCT))
    )
    return df.withColumn("unmatched_reason", reason).drop("_geo", "_grp", "_prd")


def enrich_quotes(matched: DataFrame) -> DataFrame:
    """Quotes matched at all three lookups (``matched`` from :func:`match_lookups`)."""
    extra = [c for c in ("loaded_at",) if c in matched.columns]
    return matched.filter(F.col("unmatched_reason").isNull()).select(*ENRICHED_COLUMNS, *extra)


def unmatched_quotes(matched: DataFrame) -> DataFrame:
    """Quotes leaving the flow, with the first lookup that failed."""
    return matched.filter(F.col("unmatched_reason").isNotNull()).select(
        "row_id", "module", "period", F.col("unmatched_reason").alias("reason"),
        "muni_code", "article_key",
    )
