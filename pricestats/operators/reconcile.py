"""Reconciliation of exported report rows between a legacy and a current run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestats.functions.text import collapse_spaces, utrim

COMPARED_COLUMNS = ["muni_code", "product", "n_quotes", "mean_price", "min_price", "max_price"]
DOUBLE_COLUMNS = ["mean_price", "min_price", "max_price"]
REPORT_KEY = ["module", "period", "sheet_norm"]

# Numbers match when |l - r| <= ABS_TOL + REL_TOL * |r|, or both are null.
ABS_TOL = 1e-5
REL_TOL = 1e-5


def normalise_report_rows(rows: DataFrame) -> DataFrame:
    """Trim text and blank its nulls, round doubles to six places (half even),
    normalise sheet names; rows with every compared value null are dropped."""
    any_value = F.coalesce(*[F.col(c).cast("string") for c in COMPARED_COLUMNS]).isNotNull()
    return rows.filter(any_value).select(
        "side", collapse_spaces("sheet").alias("sheet_norm"), "module", "period",
        F.coalesce(utrim("muni_code"), F.lit("")).alias("muni_code"),
        F.coalesce(utrim("product"), F.lit("")).alias("product"),
        "n_quotes",
        *[F.bround(F.col(c), 6).alias(c) for c in DOUBLE_COLUMNS],
    )


def report_shape_diff(norm: DataFrame) -> DataFrame:
    counts = norm.groupBy(*REPORT_KEY).agg(
        F.count_if(F.col("side") == "legacy").alias("n_legacy"),
        F.count_if(F.col("side") == "current").alias("n_current"),
    )
    return counts.select(
        *REPORT_KEY, "n_legacy", "n_current", (F.col("n_current") - F.col("n_legacy")).alias("row_diff"),
        F.when((F.col("n_legacy") > 0) & (F.col("n_current") > 0), F.lit("both"))
        .when(F.col("n_legacy") > 0, F.lit("legacy_only"))
        .otherwise(F.lit("current_only")).alias("presence"),
    )


def numbers_match(left: F.Column, right: F.Column) -> F.Column:
    both_null = left.isNull() & right.isNull()
    close = F.abs(left - right) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(right)
    return both_null | F.coalesce(close, F.lit(False))


def report_value_diff(norm: DataFrame, shape: DataFrame) -> DataFrame:
    """Mismatches per column for reports with equal row counts, pairing the
    i-th rows of both sides in sorted order.

    Identical rows are first collapsed with their multiplicity; each distinct
    row then covers the positions [start, start + count) of its side, from a
    running sum.  The starts of both sides cut the positions into segments on
    which one distinct row of each side applies (found by carrying the last
    row forward), and a segment contributes its length to every column that
    differs.  Repeated exports therefore never grow the sort, and no pairs of
    rows are generated.
    """
    same = shape.filter((F.col("presence") == "both") & (F.col("row_diff") == 0)).select(*REPORT_KEY, "n_legacy")
    rows = norm.join(same.select(*REPORT_KEY), REPORT_KEY, "left_semi")
    order = [F.asc_nulls_first(c) for c in COMPARED_COLUMNS]
    distinct = rows.groupBy("side", *REPORT_KEY, *COMPARED_COLUMNS).agg(F.count("*").alias("mult"))
    running = Window.partitionBy("side", *REPORT_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = distinct.withColumn("start", F.sum("mult").over(running) - F.col("mult"))
    values = F.struct(*COMPARED_COLUMNS)
    starts = ranged.groupBy(*REPORT_KEY, "start").agg(
        F.max(F.when(F.col("side") == "legacy", values)).alias("l"),
        F.max(F.when(F.col("side") == "current", values)).alias("c"),
    )
    by_pos = Window.partitionBy(*REPORT_KEY).orderBy("start")
    carried = by_pos.rowsBetween(Window.unboundedPreceding, 0)
    segments = starts.join(same, REPORT_KEY).select(
        *REPORT_KEY, "n_legacy",
        F.last("l", ignorenulls=True).over(carried).alias("l"),
        F.last("c", ignorenulls=True).over(carried).alias("c"),
        (F.coalesce(F.lead("start").over(by_pos), F.col("n_legacy")) - F.col("start")).alias("length"),
    )
    mism = []
    for c in COMPARED_COLUMNS:
        left, right = F.col(f"l.{c}"), F.col(f"c.{c}")
        ok = numbers_match(left, right) if c in DOUBLE_COLUMNS else left.eqNullSafe(right)
        mism.append(F.struct(F.lit(c).alias("column_name"), F.when(~ok, F.col("length")).otherwise(0).alias("n")))
    per_seg = segments.select(*REPORT_KEY, "n_legacy", F.explode(F.array(*mism)).alias("m"))
    return per_seg.groupBy(*REPORT_KEY, "m.column_name").agg(
        F.first("n_legacy").alias("n_rows"), F.sum("m.n").cast("bigint").alias("n_mismatch")
    ).select(*REPORT_KEY, "column_name", "n_rows", "n_mismatch")


def reconciliation_summary(shape: DataFrame, value_diff: DataFrame) -> DataFrame:
    failing = value_diff.groupBy(*REPORT_KEY).agg(F.sum("n_mismatch").alias("mism"))
    df = shape.join(failing, REPORT_KEY, "left")
    passed = (F.col("presence") == "both") & (F.col("row_diff") == 0) & (F.coalesce(F.col("mism"), F.lit(0)) == 0)
    s = df.groupBy("module").agg(
        F.count("*").alias("n_reports"),
        F.count_if(F.col("presence") != "both").alias("n_missing"),
        F.count_if(passed).alias("n_pass"),
    ).withColumn("n_fail", F.col("n_reports") - F.col("n_missing") - F.col("n_pass"))
    total = F.col("n_pass") + F.col("n_fail")
    return s.withColumn("pass_rate", F.when(total > 0, F.col("n_pass") / total)).select(
        "module", "n_reports", "n_missing", "n_pass", "n_fail", "pass_rate"
    )


def worst_columns(value_diff: DataFrame, top: int = 5) -> DataFrame:
    per = value_diff.groupBy("module", "column_name").agg(F.sum("n_mismatch").alias("n_mismatch")).filter(
        F.col("n_mismatch") > 0
    )
    w = Window.partitionBy("module").orderBy(F.desc("n_mismatch"), F.asc("column_name"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).select(
        "module", "rank", "column_name", "n_mismatch"
    )


def reconcile_cells(ours_cells: DataFrame, norm: DataFrame) -> DataFrame:
    """Our published cells pooled per (module, period, muni, product) against
    the legacy published-cell export, classified per key."""
    key = ["module", "period", "muni_code", "product"]
    ours = ours_cells.filter("published").groupBy(*key).agg(
        F.sum("price_sum").alias("s"), F.sum("n_quotes").alias("our_n")
    ).select(*key, "our_n", (F.col("s").cast("double") / F.col("our_n")).alias("our_mean"))
    legacy_rows = norm.filter((F.col("side") == "legacy") & (F.col("sheet_norm") == "published cells"))
    first = F.min_by(
        F.struct("n_quotes", "mean_price"),
        F.struct(F.col("mean_price").isNull().alias("nulls_last"), F.col("mean_price"), F.col("n_quotes")),
    )
    legacy = legacy_rows.groupBy(*key).agg(first.alias("f")).select(
        *key, F.col("f.n_quotes").alias("legacy_n"), F.col("f.mean_price").alias("legacy_mean"),
        F.lit(True).alias("_legacy"),
    )
    both = ours.withColumn("_ours", F.lit(True)).join(legacy, key, "full")
    status = (
        F.when(F.col("_legacy").isNull(), F.lit("only_ours"))
        .when(F.col("_ours").isNull(), F.lit("only_legacy"))
        .when(
            F.coalesce(F.col("our_n") == F.col("legacy_n"), F.lit(False))
            & F.coalesce(F.abs(F.col("legacy_mean") - F.col("our_mean")) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(F.col("our_mean")), F.lit(False)),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return both.select(*key, "our_n", "legacy_n", "our_mean", "legacy_mean", status.alias("status"))
