"""Two-phase top-k equals a plain ranking over each whole group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricestats.operators.ranking import top_k_per_group


def test_top_k_matches_single_window_ranking(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with most rows, thin groups, tied scores and null scores.
    for i in range(3000):
        group = "hot" if i % 10 < 8 else f"g{i % 7}"
        score = None if i % 97 == 0 else float(rng.randint(0, 50))
        rows.append((group, f"k{i:05d}", score))
    df = spark.createDataFrame(rows, "grp string, key string, score double")
    order = [F.desc_nulls_last("score"), F.asc("key")]
    got = top_k_per_group(df, ["grp"], order, 12, spread=["key"], buckets=16)
    plain = Window.partitionBy("grp").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(plain).cast("int")).filter("rank <= 12")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.filter("grp = 'hot'").count() == 12


def test_top_k_keeps_small_groups_whole(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "z", None)], "grp string, key string, s double")
    got = top_k_per_group(df, ["grp"], [F.desc_nulls_last("s"), F.asc("key")], 5, spread=["key"])
    assert sorted(map(tuple, got.collect())) == [("a", "x", 1.0, 2), ("a", "y", 2.0, 1), ("b", "z", None, 1)]
