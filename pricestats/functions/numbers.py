"""Exact price comparisons.

Cell means are kept as an exact decimal sum and a count.  Deciding a trend or a
threshold on floating-point means depends on summation order, so the decisions
below cross-multiply the exact sums instead:

    mean_cur / mean_prev - 1  =  num / den,
    num = sum_cur * n_prev - sum_prev * n_cur,   den = sum_prev * n_cur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricestats.functions.text import col_of

# Published trend labels.
TREND_UP = "Positiva"
TREND_DOWN = "Negativa"
TREND_STABLE = "Estable"
TREND_NONE = "n.d."


def pct_change(value: str | Column, base: str | Column) -> Column:
    """(value / base - 1) * 100 as double; null when either is null or base is 0."""
    v, b = col_of(value).cast("double"), col_of(base).cast("double")
    return (F.try_divide(v, F.when(b != 0, b)) - 1.0) * 100.0


def change_terms(sum_cur, n_cur, sum_prev, n_prev) -> tuple[Column, Column]:
    """Numerator and denominator of the relative change, exact in decimals."""
    sc, nc, sp, np_ = (col_of(x) for x in (sum_cur, n_cur, sum_prev, n_prev))
    num = sc * np_ - sp * nc
    den = sp * nc
    return num, den


def exact_trend(sum_cur, n_cur, sum_prev, n_prev) -> Column:
    """'Positiva', 'Negativa', 'Estable' from exact sums; 'n.d.' without a base."""
    num, _ = change_terms(sum_cur, n_cur, sum_prev, n_prev)
    return (
        F.when(col_of(sum_prev).isNull() | col_of(n_prev).isNull(), F.lit(TREND_NONE))
        .when(num > 0, F.lit(TREND_UP))
        .when(num < 0, F.lit(TREND_DOWN))
        .otherwise(F.lit(TREND_STABLE))
    )


def change_at_least(num: Column, den: Column, pct: float | int) -> Column:
    """Exact test ``100 * num / den >= pct`` for a positive ``den``."""
    return num * 100 >= den * F.lit(pct)


def change_at_most(num: Column, den: Column, pct: float | int) -> Column:
    """Exact test ``100 * num / den <= pct`` for a positive ``den``."""
    return num * 100 <= den * F.lit(pct)


def exact_pct_change(sum_cur, n_cur, sum_prev, n_prev) -> Column:
    """Change in percent as a double, from the exact numerator and denominator."""
    num, den = change_terms(sum_cur, n_cur, sum_prev, n_prev)
    return F.try_divide(num.cast("double") * 100.0, F.when(den != 0, den.cast("double")))
