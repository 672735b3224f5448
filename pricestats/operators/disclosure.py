"""Published prices that could give an outlet away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.functions.text import upper_trim
from pricestats.operators.aggregate import CELL_KEY
from pricestats.operators.reports import report_groups


def disclosure_audit(kept: DataFrame, modules: DataFrame) -> DataFrame:
    """Reported cells whose quotes come from fewer outlets than the module's minimum of quotes.

    Outlets are told apart by their trimmed, upper-cased name; quotes without one
    count as a single outlet, ''.  The quotes are combined per cell and outlet
    first, so an outlet with many quotes is one row when the cells are formed.
    """
    named = kept.withColumn("_source", F.col("source")).withColumn("_outlet", F.coalesce(upper_trim("_source"), F.lit("")))
    outlets = named.groupBy(*CELL_KEY, "_outlet").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"))
    cells = outlets.groupBy(*CELL_KEY).agg(
        F.sum("n").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_outlets"),
        F.array_sort(F.collect_list("_outlet")).alias("outlets"),
        F.sum("s").alias("s"),
    )
    few = cells.join(modules.select("module", "min_n"), "module").filter("n_quotes >= min_n AND n_outlets < min_n")
    return few.join(report_groups(modules), ["module", "product_group"], "left_semi").select(
        *CELL_KEY, "n_quotes", "n_outlets", "outlets", (F.col("s").cast("double") / F.col("n_quotes")).alias("mean_price")
    )
