"""Whether stored runs are complete, from the log of their stage tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stages that a complete run has stored, in order.
REQUIRED_STAGES = [
    "clean", "unmatched", "enriched", "duplicates", "checked", "dispersion", "outliers", "published", "suppressed", "compared",
]

#: Row counts that add up: a stage and those that share its rows.
BALANCES = [("clean", ["unmatched", "enriched"]), ("enriched", ["duplicates", "checked"]), ("compared", ["published"])]

KEY = ["module", "period"]


def _stage_rows(log: DataFrame) -> DataFrame:
    """The rows of each required stage by run, as a map; the last attempt to write a stage counts."""
    return (
        log.filter(F.col("stage").isin(REQUIRED_STAGES)).groupBy(*KEY, "run_id", "stage")
        .agg(F.max_by("n_rows", "entry_id").alias("n"))
        .groupBy(*KEY, "run_id").agg(F.map_from_entries(F.collect_list(F.struct("stage", "n"))).alias("rows"))
    )


def _judged(runs: DataFrame) -> DataFrame:
    """``runs`` with ``missing`` stages, whether row counts are ``balanced``, and ``complete``, from their map ``rows``."""
    n: dict[str, Column] = {s: F.try_element_at("rows", F.lit(s)) for s in REQUIRED_STAGES}
    missing = F.array_compact(F.array(*[F.when(n[s].isNull(), F.lit(s)) for s in REQUIRED_STAGES]))
    balanced = F.lit(True)
    for whole, parts in BALANCES:
        # An equation with a missing stage is null and counts as met.
        balanced = balanced & F.coalesce(n[whole] == sum((n[p] for p in parts[1:]), n[parts[0]]), F.lit(True))
    return runs.withColumns({"missing": missing, "balanced": balanced}).withColumn("complete", (F.size("missing") == 0) & F.col("balanced"))


def run_status(log: DataFrame, due: DataFrame) -> DataFrame:
    """``module, period, run_id, missing, balanced, complete`` of the latest run.

    ``log`` has a row for each attempt to write a stage (``entry_id, run_id,
    module, period, stage, n_rows``); null ``n_rows`` means that the write did
    not finish.  ``due`` lists modules and periods to report also when no run
    exists.
    """
    last = log.groupBy(*KEY).agg(F.max("run_id").alias("run_id"))
    told = due.select(*KEY).union(log.select(*KEY)).distinct().join(last, KEY, "left").join(_stage_rows(log), [*KEY, "run_id"], "left")
    return _judged(told).select(*KEY, "run_id", "missing", "balanced", "complete")


def replaced_runs(log: DataFrame) -> DataFrame:
    """``module, period, run_id, complete, replaced, n_rows`` of every logged run.

    A run is replaced if a later one of the same module and period is complete.
    The latest complete run and those after it never are, so a stopped run can
    still be restarted.
    """
    runs = log.groupBy(*KEY, "run_id").agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
    runs = _judged(runs.join(_stage_rows(log), [*KEY, "run_id"], "left"))
    latest = F.max(F.when(F.col("complete"), F.col("run_id"))).over(Window.partitionBy(*KEY))
    return runs.select(*KEY, "run_id", "complete", F.coalesce(F.col("run_id") < latest, F.lit(False)).alias("replaced"), "n_rows")
