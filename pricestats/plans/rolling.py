"""The rolling review history, carried from run to run.

The quotes of a period are stored once.  Beside them, every run stores which
periods its history holds: those that the history before it held and its own,
but only the latest four.  So a history is four references, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.operators.history import latest_four_periods
from pricestats.session import materialise
from pricestats.sources.store import StageStore

QUOTES, HELD = "history_quotes", "history_periods"
QUOTE_COLUMNS = ["row_id", "module", "period", "cpc", "source", "product", "price"]


def append_periods(store: StageStore, enriched: DataFrame) -> None:
    """One run: add the quotes of new periods, in date order, to the stored history.

    Each module continues from the last report period before its first new one.
    A period that was stored before is replaced, so it can be run again.
    """
    new = materialise(enriched.select("module", "period").distinct())
    before = store.read(HELD)
    known = new
    if before is not None:
        first = new.groupBy("module").agg(F.min("period").alias("first"))
        earlier = before.join(first, "module").filter("period < first")
        last = earlier.groupBy("module").agg(F.max("period").alias("period"))
        known = new.union(earlier.join(last, ["module", "period"], "left_semi").select("module", "held"))
    held = latest_four_periods(known).join(new.select("module", F.col("period").alias("report_period")), ["module", "report_period"], "left_semi")
    # Read what the last run stored before this run is published.
    held = materialise(held.select("module", F.col("report_period").alias("period"), F.col("period").alias("held")))
    run = store.new_run()
    store.write(enriched.select(*QUOTE_COLUMNS), QUOTES, run)
    store.write(held, HELD, run)
    store.publish(new, [QUOTES, HELD], run)


def append_all(store: StageStore, enriched: DataFrame, periods_per_run: int = 36) -> None:
    """Run all periods of ``enriched`` in date order, so many at a time."""
    periods = [r.period for r in enriched.select("period").distinct().orderBy("period").collect()]  # months of the survey
    for at in range(0, len(periods), periods_per_run):
        some = periods[at : at + periods_per_run]
        append_periods(store, enriched.filter(F.col("period").between(some[0], some[-1])))


def stored_history(spark: SparkSession, store: StageStore) -> DataFrame:
    """The history of every report period, one row for each quote that it holds."""
    held, quotes = store.read(HELD), store.read(QUOTES)
    if held is None or quotes is None:
        return spark.createDataFrame([], "module string, report_period date, row_id bigint, period date, month_num int, cpc string, source string, product string, price decimal(18,4)")
    held = held.select("module", F.col("period").alias("report_period"), F.col("held").alias("period"))
    return held.join(quotes, ["module", "period"]).select(
        "module", "report_period", "row_id", "period", F.month("period").cast("int").alias("month_num"), "cpc", "source", "product", "price"
    )
