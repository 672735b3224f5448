"""Incremental loading of raw quotes into the clean quote table.

Each run takes the raw quotes loaded after the load watermark (the largest
``loaded_at`` already processed), cleans them and merges them into the clean
table by ``row_id``: only the (module, period) partitions touched by the new
rows are replaced, so a late quote updates its own period's partition, and a
quote that comes again for another period leaves its earlier one.  The watermark is stored after the data; a run
stopped in between is simply repeated, and the merge by row id makes the
repeat harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.operators import clean as clean_ops
from pricestats.session import materialise
from pricestats.sources.store import StageStore

WATERMARK = "_load_watermark"


class IncrementalCleanLoader:
    def __init__(self, spark: SparkSession, store: StageStore, table: str = "clean"):
        self.spark = spark
        self.store = store
        self.table = table

    def watermark(self):
        wm = self.store.stored(WATERMARK)
        if wm is None:
            return None
        row = wm.agg(F.max("loaded_at")).first()
        return row[0] if row else None

    def run(self, raw: DataFrame, modules: DataFrame, until=None) -> int:
        """Load rows with watermark < loaded_at <= ``until``; returns the number
        of raw rows taken."""
        wm = self.watermark()
        batch = raw
        if wm is not None:
            batch = batch.filter(F.col("loaded_at") > F.lit(wm))
        if until is not None:
            batch = batch.filter(F.col("loaded_at") <= F.lit(until))
        n = batch.count()
        if n == 0:
            return 0
        cleaned = clean_ops.clean_quotes(batch, modules)
        existing = self.store.read(self.table)
        touched = cleaned.select("module", "period").distinct()
        if existing is None:
            merged = cleaned
        else:
            # Few quotes come again and few periods are touched: stored, they are sent to the clean quotes.
            again = materialise(existing.join(batch.select("row_id"), "row_id", "left_semi").select("row_id", "module", "period"))
            touched = materialise(touched.unionByName(again.select("module", "period")).distinct())
            kept = existing.join(touched, ["module", "period"], "left_semi").join(again, "row_id", "left_anti")
            merged = kept.select(*cleaned.columns).unionByName(cleaned)
        run = self.store.new_run()
        self.store.write(merged, self.table, run)
        self.store.publish(touched, [self.table], run)
        self.store.append(batch.agg(F.max("loaded_at").alias("loaded_at")), WATERMARK)
        return n

    def table_df(self) -> DataFrame | None:
        return self.store.read(self.table)
