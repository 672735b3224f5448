"""Market prices that were published one survey step ago and are missing now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.functions.periods import previous_period
from pricestats.operators.compare import POOL_KEY, pooled_previous


def dropped_markets(cells: DataFrame, rejected: DataFrame, surveyed: DataFrame, modules: DataFrame) -> DataFrame:
    """Markets and products of ``surveyed`` modules and periods that lost their price, with the cause.

    ``rejected`` holds the rejected quotes matched to municipality and product.
    The cause is ``suppressed`` if quotes were kept but too few to publish, else
    ``rejected`` if some were refused, else ``absent``.
    """
    now = cells.groupBy(*POOL_KEY).agg(F.sum("n_quotes").alias("n_kept"), F.bool_or("published").alias("_published"))
    refused = rejected.groupBy(*POOL_KEY).agg(F.count(F.lit(1)).alias("n_rejected"))
    before = pooled_previous(cells, modules).join(surveyed.select("module", "period").distinct(), ["module", "period"], "left_semi")
    lost = before.join(now, POOL_KEY, "left").filter("NOT coalesce(_published, false)").join(refused, POOL_KEY, "left")
    lost = lost.fillna(0, ["n_kept", "n_rejected"]).join(modules.select("module", "step_months"), "module", "left")
    cause = F.when(F.col("n_kept") > 0, "suppressed").when(F.col("n_rejected") > 0, "rejected").otherwise("absent")
    return lost.select(
        *POOL_KEY, previous_period("period", "step_months").alias("prev_period"), F.col("prev_n").alias("prev_n_quotes"),
        (F.col("prev_sum").cast("double") / F.col("prev_n")).alias("prev_mean"), "n_kept", "n_rejected", cause.alias("cause"),
    )
