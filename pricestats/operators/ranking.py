"""Exact top-k per group without one task per group.

A window partitioned by the group alone sends every row of a group to one
task, so one hot module or period would be ranked by a single core.  Here the
rows are first ranked inside (group, bucket), the bucket a hash of columns
that vary within the group, and only each bucket's best ``k`` rows go on to
the final ranking per group.  The result is exact: a row in the overall top
``k`` of its group is also in the top ``k`` of its bucket.  The ordering must
be total (it ends with columns that make rows unique) so the ranks are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestats.session import materialise


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Sequence[str],
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The best ``k`` rows of each ``group`` by ``order``, ranked 1..k in ``rank_col``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_inner", F.row_number().over(inner))
        .filter(F.col("_inner") <= k)
        .drop("_bucket", "_inner")
    )
    outer = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(outer).cast("int")).filter(F.col(rank_col) <= k)


def numbered_within(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``position``: each row's place, from 1 without gaps, among the rows of its keys.

    Rows are sorted by ``order``, nulls last, over as many tasks as the data
    need: they are range-partitioned, and only the number of rows of each key
    and partition is added up.  ``keys`` hold no nulls.
    """
    sort = [*keys, *[F.asc_nulls_last(c) for c in order]]
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranged = materialise(ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return ranged.join(starts, [*keys, "_part"]).select(*df.columns, place.alias("position"))
