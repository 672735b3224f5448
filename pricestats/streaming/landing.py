"""Landing folder of raw quote files, as a stream source.

Quotes arrive as Parquet files in a landing folder.  ``stage_arrivals`` lays an
existing raw-quote table out as such a folder, one file set per load slice in
``loaded_at`` order, so the stream replays the table in arrival order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.session import settings
from pricestats.sources.tables import RAW_QUOTES_SCHEMA


def load_cuts(raw: DataFrame, n_slices: int) -> list:
    """``loaded_at`` values cutting the table into about ``n_slices`` equal
    slices (approximate quantiles, a few values on the driver)."""
    probs = [i / n_slices for i in range(1, n_slices)]
    epoch = raw.select(F.unix_micros("loaded_at").cast("double").alias("t"))
    cuts = epoch.approxQuantile("t", probs, 0.001) if probs else []
    return sorted(set(int(c) for c in cuts))


def stage_arrivals(raw: DataFrame, landing: str, n_slices: int = 4) -> list[str]:
    """Write ``raw`` into ``landing`` as one sub-folder per load slice, oldest
    first, and return the folders in arrival order.

    All slices are written in one pass over the table, each by a writer of its
    own, so the rows need not be sorted.  A stream takes files by their time of
    change, so this is then set in the order of the slices.
    """
    spark, t = raw.sparkSession, F.unix_micros("loaded_at")
    cuts = load_cuts(raw, n_slices)
    place = sum((F.when(t > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(cuts) + 1)}):
        raw.withColumn("slice", F.format_string("%05d", place)).write.partitionBy("slice").parquet(landing)
    root = spark._jvm.org.apache.hadoop.fs.Path(landing)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = sorted(f.getPath().toString() for f in files.listStatus(root) if f.isDirectory())
    if not folders:  # an empty table arrives as an empty file
        folders = [f"{landing}/slice=00000"]
        raw.write.parquet(folders[0])
    now = int(time.time())
    for i, folder in enumerate(folders):
        for file in files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder)):
            files.setTimes(file.getPath(), 1000 * (now - len(folders) + i), -1)
    return folders


def quote_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Streaming DataFrame of raw quotes arriving in ``landing``."""
    return (
        spark.readStream.schema(RAW_QUOTES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
