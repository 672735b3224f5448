"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestats.session import new_run_dir, work_dir

#: Spaces that separate words: the ASCII blanks, as Java and Python patterns read them.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    An expression inside a lambda function runs again for every element, also
    when the planner moves it there from a column of an earlier step.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Later steps read the stored rows, so nothing is computed twice and a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` in the shared checkpoint folder, for small tables that a loop reads again."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def position_within(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``position``: each row's place, from 0, among the rows of its keys.

    The rows are range-partitioned by keys and order, so a key with a third of
    all rows spreads over many tasks.  Only one row per key and partition is
    gathered to add up how many rows of the key lie in earlier partitions.
    Rows equal in keys and order take neighbouring places in any order.
    """
    ranged = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "positions")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*keys, "_part")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_part").alias("_at"), "_first", "_before")
    )
    same = F.col("_part") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return (
        ranged.join(starts, same)
        .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before"))
        .select(*df.columns, "position")
    )


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``).

    A component is named by its smallest node.  Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it knows,
    until no edge changes; the number of rounds grows with the logarithm of
    the longest path.  Edges stay distributed throughout.
    """
    edges = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpointed(
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.m").alias("b"))
            .where("a <> b")
            .distinct()
        )
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
