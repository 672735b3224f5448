"""Quotes from survey workbooks, whatever their header spelling and column order.

A workbook arrives as rows of text cells.  Each data sheet's own header row tells
where its columns are.  That map, one row per sheet, is joined to the cells, so
sheets of any layout are read in one pass.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestats.functions.text import col_of, utrim
from pricestats.operators import clean

DATA_SHEET = "informacion insumos"

# Headers of each column, without case, accents, spaces and punctuation.
HEADERS = {
    "muni_code": ["municipio", "codigompio", "codigomunicipio"],
    "source": ["fuente"],
    "informant": ["informante"],
    "cpc": ["codigocpc"],
    "article": ["articulo"],
    "brand": ["casacom"],
    "registry": ["regica"],
    "unit_spec": ["unmed"],
    "characteristic": ["caracte"],
    "price": ["precioactual"],
    "status": ["estado"],
}

# Latin letters with accents, and the letters below them.
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x250)) if unicodedata.decomposition(c)[:1].isalnum() and unicodedata.normalize("NFD", c)[0].isalpha())
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)

SHEET = ["workbook_id", "sheet"]


def without_accents(c: str | Column) -> Column:
    """Lower case, without accents, also those written as characters of their own."""
    return F.regexp_replace(F.lower(F.translate(col_of(c), ACCENTED, PLAIN)), r"\p{M}", "")


def header_name(c: Column) -> Column:
    return F.regexp_replace(without_accents(c), r"[^\p{L}\p{N}]", "")


def data_sheets(rows: DataFrame) -> DataFrame:
    return rows.filter(without_accents(utrim("sheet")) == DATA_SHEET)


def column_maps(rows: DataFrame) -> DataFrame:
    """Per data sheet with a header, the place of every known column from 0; null when absent.

    The header is row 1, the first in file order if it comes twice.  Of several
    matching headers the leftmost counts.
    """
    first = data_sheets(rows).filter("row_no = 1").groupBy(*SHEET).agg(F.min_by("cells", "line_id").alias("header"))
    named = first.filter(F.exists("header", lambda h: h.isNotNull())).withColumn("header", F.transform("header", header_name))
    place = lambda names: F.array_position(F.transform("header", lambda h: F.coalesce(h.isin(names), F.lit(False))), F.lit(True))
    return named.select(*SHEET, *[F.nullif(place(names), F.lit(0)).alias(f"at_{c}") for c, names in HEADERS.items()])


def sheet_quotes(rows: DataFrame) -> DataFrame:
    """The rows below the headers as raw quotes, with ``workbook_id``.

    A sheet without a status column holds accepted quotes only.
    """
    cells = data_sheets(rows).filter("row_no > 1").join(column_maps(rows), SHEET)
    at = lambda c: F.get("cells", (F.col(f"at_{c}") - 1).cast("int"))
    values = {c: at(c) for c in HEADERS}
    values["status"] = F.when(F.col("at_status").isNull(), clean.ACCEPTED_STATUSES[0]).otherwise(at("status"))
    return cells.select(
        F.col("line_id").alias("row_id"), "workbook_id", "module", "period", *[v.alias(c) for c, v in values.items()],
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def workbook_import(rows: DataFrame, modules: DataFrame) -> DataFrame:
    """Clean quotes of all data sheets; ``row_id`` is the line in the delivery."""
    tagged = clean.tag_raw_quotes(sheet_quotes(rows), modules, carried=["workbook_id"])
    columns = ["row_id", "workbook_id", *clean.CLEAN_COLUMNS[1:]]
    return tagged.filter(F.col("reject_reason").isNull()).select(*columns)


def workbooks_without_data(rows: DataFrame) -> DataFrame:
    """Workbooks of which no sheet can be imported, and what they lack.

    ``sheet``: no data sheet; ``header``: data sheets without header cells;
    ``price``: no price column in any of them.
    """
    named = data_sheets(rows).select("workbook_id", F.lit(True).alias("_sheet")).distinct()
    mapped = column_maps(rows).groupBy("workbook_id").agg(F.max("at_price").alias("_price"), F.lit(True).alias("_header"))
    books = rows.select("workbook_id", "module", "period").distinct().join(named, "workbook_id", "left").join(mapped, "workbook_id", "left")
    lacks = F.when(F.col("_sheet").isNull(), "sheet").when(F.col("_header").isNull(), "header").when(F.col("_price").isNull(), "price")
    return books.select("workbook_id", "module", "period", lacks.alias("lacks")).filter("lacks IS NOT NULL")


def csv_rows(spark: SparkSession, path: str, columns: int = 64) -> DataFrame:
    """Comma-separated extracts under ``path`` in the form of workbook rows.

    Each file is a workbook of one data sheet whose first line is the header.
    Folders ``module=.../period=...`` tell its module and period.  Quoted line
    breaks belong to their cell, so a file is read by one task.
    """
    names = [f"_{i}" for i in range(columns)]
    schema = ", ".join([*[f"{n} string" for n in names], "module string", "period date"])
    lines = spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(path)
    lines = lines.select(F.array(*names).alias("cells"), "module", "period", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("line_id"))
    first = F.min("line_id").over(Window.partitionBy("_file"))
    return lines.select(
        "line_id", F.xxhash64("_file").alias("workbook_id"), "module", "period", F.lit(DATA_SHEET).alias("sheet"),
        F.when(F.col("line_id") == first, 1).otherwise(2).alias("row_no"), "cells",
    )
