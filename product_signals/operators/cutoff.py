"""The as-of date of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, date_col: str = "date") -> dt.date | None:
    """Greatest date of a table (one aggregate returning a single value to the driver)."""
    return df.agg(F.max(date_col)).first()[0]


def earliest_date(df: DataFrame, date_col: str = "date") -> dt.date | None:
    return df.agg(F.min(date_col)).first()[0]


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def resolve_cutoff(reference: DataFrame, cutoff=None, date_col: str = "date") -> dt.date:
    """The given cutoff, else the latest date of ``reference`` (the search history by default).

    The result is a plain date, so later filters are literals that Spark pushes into the scans.
    """
    if cutoff is not None:
        return as_date(cutoff)
    latest = latest_date(reference, date_col)
    if latest is None:
        raise ValueError("cannot resolve a cutoff: the table has no dated rows")
    return latest
