"""Point-in-time lookups over state series: the newest row per key as of a date.

A state series holds one row whenever a key's state changes (costs, fees, estimates, scores).
"Newest" is decided by an explicit precedence list: the greatest value of the first column wins,
ties go to the next column, and so on, with NULL lowest. The remaining columns, in table order,
break any tie left, so the choice never depends on file or partition order.

All lookups are single aggregations keyed by the entity: ``max`` over a struct whose fields are
the precedence columns followed by the rest. Spark combines partial maxima before the shuffle, so
a key holding a large share of the rows still sends one row per task.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date_col


def _precedence(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> list[str]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    return list(order) + rest


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], cutoff=None,
               date_col: str = "date") -> DataFrame:
    """The newest whole row per key among rows dated on or before ``cutoff`` (no lower bound).

    ``order`` is the precedence list, normally starting with the date. A NULL inside the chosen
    row stays NULL: values are never filled from older rows. Output keeps the input columns and
    their order.
    """
    if cutoff is not None:
        df = df.where(F.col(date_col) <= as_date_col(cutoff))
    fields = _precedence(df, keys, order)
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def values_as_of(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 as_of: Mapping[str, object], date_col: str = "date") -> DataFrame:
    """``value`` of the newest row per key on or before each named date, in one aggregation.

    ``as_of`` maps an output column name to a date (or date column). Every key present in ``df``
    gets a row; a date with no earlier row gives NULL.
    """
    fields = _precedence(df, keys, order)
    row = F.struct(*fields)
    aggs = [F.max(F.when(F.col(date_col) <= as_date_col(d), row)).alias(name) for name, d in as_of.items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"{name}.{value}").alias(name) for name in as_of])


def latest_row_each_day(df: DataFrame, keys: Sequence[str], order: Sequence[str], start, end,
                        date_col: str = "date", day_col: str = "date") -> DataFrame:
    """For every day D from ``start`` to ``end`` and key with a row on or before D, the newest
    row as of D (carried forward between state changes).

    Rows are first reduced to the newest per key and day (partial aggregation before the
    shuffle). Each key's state changes are then ordered once, and every state covers the days
    from its date to the day before the next change (the last one up to ``end``), so each day
    is produced exactly once without a calendar join.

    Output: keys, ``day_col`` (D) and the chosen row's other columns, ``date_col`` renamed to
    ``source_date``.
    """
    start_c, end_c = as_date_col(start), as_date_col(end)
    fields = _precedence(df, keys, order)
    per_day = (df.where(F.col(date_col) <= end_c)
                 .groupBy(*keys, F.col(date_col).alias("_d"))
                 .agg(F.max(F.struct(*fields)).alias("_best")))
    nxt = F.lead("_d").over(Window.partitionBy(*keys).orderBy("_d"))
    lo = F.greatest(F.col("_d"), start_c)
    hi = F.coalesce(F.date_sub(nxt, 1), end_c)
    spans = per_day.select(*keys, "_best", lo.alias("_lo"), F.least(hi, end_c).alias("_hi"))
    days = spans.where(F.col("_lo") <= F.col("_hi")).withColumn("_day", F.explode(F.sequence("_lo", "_hi")))
    other = [c for c in df.columns if c not in keys]
    return days.select(
        *keys, F.col("_day").alias(day_col),
        *[F.col(f"_best.{c}").alias("source_date" if c == date_col else c) for c in other])
