"""Streaming cell averages and the unmatched-quote monitor.

Both read raw quotes as a stream, clean and enrich them with stream-static
joins against the fixed lookup tables, and keep their aggregates in Spark's
checkpointed state store, so a restarted query neither loses nor re-counts a
quote.  The results are exposed through ``foreachBatch`` as a complete table
rewritten each micro-batch, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.operators import clean as clean_ops, enrich
from pricestats.operators.aggregate import CELL_KEY
from pricestats.operators.quality import quote_digest
from pricestats.session import settings


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def streaming_cells(stream: DataFrame, modules: DataFrame, municipalities: DataFrame,
                    group_catalog: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Cell aggregates over a quote stream.

    A late quote simply updates its own period's cell: cells are keyed by
    period, not by arrival time, so nothing is dropped for lateness.  The
    duplicate rule needs no row order here: all copies of a quote share its
    cell and price, so counting each duplicate key once gives the same cell as
    keeping the smallest row id.  The dedup state holds one short digest per
    distinct quote.
    """
    tagged = clean_ops.tag_raw_quotes(stream, modules).filter(F.col("reject_reason").isNull())
    matched = enrich.match_lookups(tagged, municipalities, group_catalog, product_catalog)
    enriched = matched.filter(F.col("unmatched_reason").isNull())
    digest = quote_digest()
    unique = enriched.select(*CELL_KEY, "price", *[v.alias(k) for k, v in digest.items()]).dropDuplicates(list(digest))
    return unique.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_quotes"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def streaming_reasons(stream: DataFrame, modules: DataFrame, municipalities: DataFrame,
                      group_catalog: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Counts of rejected and unmatched quotes per module, period and reason."""
    tagged = clean_ops.tag_raw_quotes(stream, modules)
    matched = enrich.match_lookups(tagged, municipalities, group_catalog, product_catalog)
    reason = F.coalesce(F.col("reject_reason"), F.col("unmatched_reason"))
    return (
        matched.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .groupBy("module", "period", "reason").agg(F.count("*").alias("n_quotes"))
    )


def run_to_table(spark: SparkSession, aggregated: DataFrame, output: str, checkpoint: str,
                 finish=None) -> DataFrame:
    """Run a streaming aggregate until the available input is processed.

    Each micro-batch rewrites ``output`` with the complete current result
    (after ``finish``, a batch transformation such as a join with the module
    table).  The checkpoint holds offsets and state for restarts.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(output)

    # The state grows with the quotes: on disk it doesn't fill an executor's memory,
    # and a batch stores only what it changed.
    with settings(spark, STATE_CONF):
        query = (
            aggregated.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(output)


def publish_flag(modules: DataFrame):
    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(modules.select("module", "min_n"), "module", "left").select(
            *CELL_KEY, "n_quotes",
            (F.col("price_sum").cast("double") / F.col("n_quotes")).alias("mean_price"),
            F.coalesce(F.col("n_quotes") >= F.col("min_n"), F.lit(False)).alias("published"),
        )

    return finish
