"""Column helpers shared by the feature plans. All are built-in expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "dt.date | Column"


def as_date_col(d) -> Column:
    """A date literal, or a column passed through."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def window_start(cutoff, days: int) -> Column:
    """First day of the ``days``-long window ending at ``cutoff``."""
    return F.date_sub(as_date_col(cutoff), days - 1)


def in_window(date_col: str | Column, cutoff, days: int) -> Column:
    """``date`` lies in the ``days`` days ending at ``cutoff``, both ends included."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return d.between(window_start(cutoff, days), as_date_col(cutoff))


def sum_in_window(value: Column, date_col: str | Column, cutoff, days: int) -> Column:
    """Sum of ``value`` over rows in the window; NULL when the window holds no row."""
    return F.sum(F.when(in_window(date_col, cutoff, days), value))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def null_safe_total(cols: Iterable[str]) -> Column:
    """Sum across columns, a NULL counting as zero."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
