"""Readers for the survey's input tables.

Each table is one Parquet dataset named after the table under a base folder.
Raw quotes are read with an explicit schema whose survey fields are all text,
exactly as typed into the workbooks, so that cleaning decides what a price or a
code means rather than the reader.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("module", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("muni_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("informant", T.StringType()),
        T.StructField("cpc", T.StringType()),
        T.StructField("article", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("registry", T.StringType()),
        T.StructField("unit_spec", T.StringType()),
        T.StructField("characteristic", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MODULES_SCHEMA = T.StructType(
    [
        T.StructField("module", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("key_mode", T.StringType()),
        T.StructField("step_months", T.IntegerType()),
        T.StructField("active_months", T.ArrayType(T.IntegerType())),
        T.StructField("report_groups", T.ArrayType(T.StringType())),
        T.StructField("min_n", T.IntegerType()),
        T.StructField("gap_review", T.BooleanType()),
        T.StructField("thematic_review", T.BooleanType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table; raw quotes get the all-text schema."""
    reader = spark.read
    if name == "price_quotes":
        reader = reader.schema(RAW_QUOTES_SCHEMA)
    return reader.parquet(table_path(base_dir, name))


@dataclass
class SurveyTables:
    """Lazy handles on the input tables under one base folder."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def price_quotes(self) -> DataFrame:
        return self.table("price_quotes")

    @cached_property
    def survey_modules(self) -> DataFrame:
        return self.table("survey_modules")

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    @cached_property
    def group_catalog(self) -> DataFrame:
        return self.table("group_catalog")

    @cached_property
    def product_catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @cached_property
    def price_history(self) -> DataFrame:
        return self.table("price_history")

    @cached_property
    def reviewed_outliers(self) -> DataFrame:
        return self.table("reviewed_outliers")

    @cached_property
    def catalog_master(self) -> DataFrame:
        return self.table("catalog_master")

    @cached_property
    def catalog_updates(self) -> DataFrame:
        return self.table("catalog_updates")

    @cached_property
    def parity_cells(self) -> DataFrame:
        return self.table("parity_cells")

    @cached_property
    def workbook_rows(self) -> DataFrame:
        return self.table("workbook_rows")

    @cached_property
    def run_stage_log(self) -> DataFrame:
        return self.table("run_stage_log")
