"""Period expressions: month codes, previous period and survey cadence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricestats.functions.text import col_of

# Spanish month abbreviations used in published period codes such as ABR2026,
# January to December.
MONTH_CODES = ["ENE", "FEB", "MAR", "ABR", "MAY", "JUN", "JUL", "AGO", "SEP", "OCT", "NOV", "DIC"]


def period_label(c: str | Column) -> Column:
    """First-of-month date to its code, e.g. 2026-04-01 -> 'ABR2026'; null -> ''."""
    d = col_of(c)
    codes = F.array(*[F.lit(m) for m in MONTH_CODES])
    label = F.concat(F.element_at(codes, F.month(d)), F.lpad(F.year(d).cast("string"), 4, "0"))
    return F.coalesce(label, F.lit(""))


def label_to_period(c: str | Column) -> Column:
    """Inverse of :func:`period_label`; an unknown month code gives null."""
    text = F.upper(col_of(c))
    codes = F.array(*[F.lit(m) for m in MONTH_CODES])
    month = F.array_position(codes, F.substring(text, 1, 3)).cast("int")
    year = F.substring(text, 4, 4).try_cast("int")
    return F.when(month > 0, F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def shift_period(period: str | Column, months: str | Column | int) -> Column:
    """Move a first-of-month date by a number of months, across years."""
    m = F.lit(months) if isinstance(months, int) else col_of(months)
    return F.add_months(col_of(period), m)


def previous_period(period: str | Column, step_months: str | Column) -> Column:
    """The period one survey step earlier; an unknown step counts as 1."""
    return F.add_months(col_of(period), -F.coalesce(col_of(step_months), F.lit(1)))


def add_months_to_date(d, months: int):
    """A Python first-of-month date moved by ``months`` (for job parameters)."""
    import datetime as dt

    total = d.year * 12 + (d.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)
