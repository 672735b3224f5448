"""Report sinks: one folder per module, period and product group.

A published report is read group by group, so it is written partitioned by
``module``, ``period`` and ``product_group``.  The rebalance hint lets adaptive
execution split a large group over several tasks and merge thin ones; each
file is then sorted in publication order (department, municipality, product;
code-point order with nulls last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_PARTITIONS = ["module", "period", "product_group"]
PUBLICATION_ORDER = ["dept_name", "muni_name", "product"]


def write_report(
    report: DataFrame,
    path: str,
    fmt: str = "parquet",
    order: Sequence[str] = PUBLICATION_ORDER,
    partitions: Sequence[str] = REPORT_PARTITIONS,
) -> None:
    """Write ``report`` under ``path``; a rerun replaces only the partitions it holds.

    Order columns missing from the report are skipped, so summaries keyed by
    product alone sort by product.
    """
    keys = [c for c in order if c in report.columns]
    # The partitioned writer needs rows clustered by the partition columns; led
    # by them, this one sort serves both that and the publication order.
    order_cols = [*partitions, *[F.asc_nulls_last(c) for c in keys]]
    out = report.hint("rebalance", *partitions).sortWithinPartitions(*order_cols)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)


def write_sheets(lines: DataFrame, path: str) -> None:
    """Write text lines as one file for each module and period, sorted by ``place``, nulls first.

    A rerun replaces only the sheets that it holds.
    """
    keys = ["module", "period"]
    rows = lines.repartition(*keys).sortWithinPartitions(*keys, F.asc_nulls_first("place")).select(*keys, "line")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(path)
