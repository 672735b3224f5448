"""Cleaning of raw quotes: status and price tests, code cleaning, pack fields
and the catalog lookup key.

Every raw row ends in exactly one of two outputs: the clean quotes, or the
rejected quotes with the first failing test as ``reason``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestats.functions.text import (
    clean_registry,
    cut_at_dot,
    pad_code,
    upper_one_to_one,
    upper_trim,
    utrim,
)

# Status values, after trimming and upper-casing, that mark an accepted quote.
ACCEPTED_STATUSES = ["APROBADO", "ANALIZADO CENTRAL"]

PRICE_TYPE = T.DecimalType(18, 4)

CLEAN_COLUMNS = [
    "row_id", "module", "period", "muni_code", "source", "informant", "cpc", "article",
    "brand", "registry", "unit_spec", "characteristic", "pack", "unit", "qty",
    "article_key", "price",
]

REJECT_STATUS = "status"
REJECT_PRICE = "price"


def parse_price(c: str | Column) -> Column:
    """Trimmed text read as decimal(18,4); unreadable text, NaN and junk give null."""
    return utrim(c).try_cast(PRICE_TYPE)


def status_ok(c: str | Column) -> Column:
    return F.coalesce(upper_trim(c).isin(*ACCEPTED_STATUSES), F.lit(False))


#: The trimmed fields that the key is built from, by their raw names.
KEY_PARTS = {c: f"_key_{c}" for c in ("article", "brand", "unit_spec", "characteristic", "registry")}


def with_key_parts(df: DataFrame) -> DataFrame:
    """``df`` with the trimmed fields of the key as columns of their own."""
    return df.withColumns({name: clean_registry(c) if c == "registry" else utrim(c) for c, name in KEY_PARTS.items()})


def with_article_key(df: DataFrame) -> DataFrame:
    """``df``, with the columns of raw quotes and ``key_mode``, plus ``article_key``.

    * ``unit``: article and unit spec, a null part counting as ''.
    * ``brand_registry_unit``: article, brand, cleaned registry and unit spec;
      a part that is null, '', 'NAN' or 'NONE' becomes 'NA'.
    * ``characteristic``: article and characteristic, a null characteristic
      giving 'NAN'; a null article gives a null key.

    Parts are trimmed and joined by '_', and the whole key is upper-cased once.
    """
    return _join_key(with_key_parts(df)).drop(*KEY_PARTS.values())


def _join_key(df: DataFrame) -> DataFrame:
    a, b, u, ch, r = (F.col(c) for c in KEY_PARTS.values())
    part = lambda c: F.when(F.upper(c).isin("", "NAN", "NONE"), F.lit("NA")).otherwise(F.coalesce(c, F.lit("NA")))
    by_unit = F.concat(F.coalesce(a, F.lit("")), F.lit("_"), F.coalesce(u, F.lit("")))
    by_brand = F.concat_ws("_", *[part(c) for c in (a, b, r, u)])
    by_characteristic = F.concat(a, F.lit("_"), F.coalesce(ch, F.lit("NAN")))
    mode = F.col("key_mode")
    key = F.when(mode == "unit", by_unit).when(mode == "brand_registry_unit", by_brand).when(mode == "characteristic", by_characteristic)
    return df.withColumn("article_key", key).withColumn("article_key", upper_one_to_one(F.col("article_key")))


def with_module_settings(raw: DataFrame, modules: DataFrame) -> DataFrame:
    """Attach layout and key mode.  The module table has one row per module,
    so the planner broadcasts it from its file size."""
    settings = modules.select("module", "layout", "key_mode")
    return raw.join(settings, "module", "left")


def tag_raw_quotes(raw: DataFrame, modules: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Raw quotes with cleaned fields, parsed price and a ``reject_reason``.

    ``reject_reason`` is null for a quote that passes both tests.  ``carried``
    names further columns to keep.

    What needs no module settings is cleaned before these are joined.  In one step
    with the rest it would be more code than the JVM compiles, and run far slower.
    """
    cleaned = with_key_parts(raw).withColumns(
        {"_price": parse_price("price"), "_muni_code": pad_code("muni_code"), "_cpc": cut_at_dot("cpc")}
    )
    df = _join_key(with_module_settings(cleaned, modules))
    price = F.col("_price")
    characteristic_layout = F.col("layout") == "characteristic"
    part = lambda k: F.coalesce(utrim(F.split_part(F.col("unit_spec"), F.lit("|"), F.lit(k))), F.lit(""))
    return df.select(
        "row_id", "module", "period",
        F.col("_muni_code").alias("muni_code"),
        "source", "informant",
        F.col("_cpc").alias("cpc"),
        "article", "brand",
        F.col("_key_registry").alias("registry"),
        "unit_spec", "characteristic",
        F.when(characteristic_layout, F.col("_key_characteristic")).otherwise(part(1)).alias("pack"),
        F.when(characteristic_layout, F.lit("")).otherwise(part(2)).alias("unit"),
        F.when(characteristic_layout, F.lit("")).otherwise(part(3)).alias("qty"),
        "article_key",
        price.alias("price"),
        "loaded_at",
        F.when(~status_ok("status"), F.lit(REJECT_STATUS))
        .when(F.coalesce(price <= 0, F.lit(True)), F.lit(REJECT_PRICE))
        .alias("reject_reason"),
        F.col("status").alias("raw_status"),
        F.col("price").alias("raw_price"),
        *carried,
    )


def clean_quotes(raw: DataFrame, modules: DataFrame) -> DataFrame:
    """Accepted raw quotes with a usable price, cleaned (plus ``loaded_at``)."""
    return (
        tag_raw_quotes(raw, modules)
        .filter(F.col("reject_reason").isNull())
        .select(*CLEAN_COLUMNS, "loaded_at")
    )


def rejected_quotes(raw: DataFrame, modules: DataFrame) -> DataFrame:
    """Raw quotes failing the status or price test, with the first failing test."""
    return (
        tag_raw_quotes(raw, modules)
        .filter(F.col("reject_reason").isNotNull())
        .select("row_id", "module", "period", F.col("reject_reason").alias("reason"),
                "raw_status", "raw_price")
    )


def build_article_key(raw: DataFrame, modules: DataFrame) -> DataFrame:
    """Lookup key of every raw quote, accepted or not."""
    return with_article_key(with_module_settings(raw, modules)).select("row_id", "module", "article_key")


# Rules of the quote contract, checked on clean quotes.
QUOTE_RULES = [
    "muni_code_null", "muni_code_length", "cpc_null", "article_null",
    "unit_spec_null", "period_null", "price_null", "price_not_positive",
]


def quote_contract_violations(clean: DataFrame) -> DataFrame:
    """One row per clean quote and broken rule, with the offending value.

    The rules are evaluated as one array per row and exploded, so the check is
    a single narrow pass over the quotes.
    """
    text = lambda c: F.col(c).cast("string")
    checks = [
        ("muni_code_null", F.col("muni_code").isNull(), text("muni_code")),
        ("muni_code_length", F.length("muni_code") != 5, text("muni_code")),
        ("cpc_null", F.col("cpc").isNull(), text("cpc")),
        ("article_null", F.col("article").isNull(), text("article")),
        ("unit_spec_null", F.col("unit_spec").isNull(), text("unit_spec")),
        ("period_null", F.col("period").isNull(), text("period")),
        ("price_null", F.col("price").isNull(), text("price")),
        ("price_not_positive", F.col("price") <= 0, text("price")),
    ]
    broken = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), value.alias("value")))
                  for rule, cond, value in checks])
    )
    return (
        clean.select("row_id", "module", "period", F.explode(broken).alias("v"))
        .select("row_id", "module", "period", "v.rule", "v.value")
    )


class ContractViolation(Exception):
    """Raised by a strict run when the quote contract is broken."""


def enforce_contract(violations: DataFrame, strict: bool) -> None:
    """Strict runs stop when any violation exists; lenient runs carry on."""
    if strict and not violations.isEmpty():
        sample = [r.asDict() for r in violations.limit(5).collect()]
        raise ContractViolation(f"quote contract broken, for example: {sample}")


GEOGRAPHY_RULES = ["code_length", "dept_code_null", "dept_name_null", "duplicate_code"]


def geography_contract_violations(municipalities: DataFrame) -> DataFrame:
    """One row per municipality row and broken rule.

    The duplicate test counts padded codes with an aggregate joined back, so a
    code held by many rows is pre-aggregated before the join.
    """
    geo = municipalities.select(
        F.col("muni_code").alias("raw_code"),
        pad_code("muni_code").alias("code"),
        "dept_code", "dept_name",
    )
    held = geo.groupBy("code").agg(F.count("*").alias("n_rows"))
    geo = geo.join(held, geo["code"].eqNullSafe(held["code"]), "left").drop(held["code"])
    checks = [
        ("code_length", F.coalesce(F.length("code") != 5, F.lit(True))),
        ("dept_code_null", F.col("dept_code").isNull()),
        ("dept_name_null", F.col("dept_name").isNull()),
        ("duplicate_code", F.col("n_rows") > 1),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    return geo.select("raw_code", "code", F.explode(broken).alias("rule"))
