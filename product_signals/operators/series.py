"""Operators over keyed daily series: roll-ups, trailing-window statistics and rolling histories.

Every function takes the key columns, the date column and the value as arguments, so it applies
to any keyed daily series; the product features are compositions of these. A cutoff may be a
date literal (one as-of date, filters reach the Parquet scan) or a column (one cutoff per row,
for many as-of dates at once).

Skew: a key may hold a large share of the rows. Every per-key aggregation here is either
combined map-side before the shuffle (sums, counts, min/max) or runs over data already reduced
to at most one row per key and day, so no task ever receives a key's raw rows whole.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_date_col, in_window, ratio


def daily_totals(df: DataFrame, keys: Sequence[str], value: Column, date_col: str = "date",
                 name: str = "value", rows_name: str | None = None) -> DataFrame:
    """One row per key and date present: the sum of ``value`` (NULL counted as 0) and,
    if ``rows_name`` is given, the number of rows of that day."""
    aggs = [F.sum(F.coalesce(value, F.lit(0))).alias(name)]
    if rows_name:
        aggs.append(F.count(F.lit(1)).alias(rows_name))
    return df.groupBy(*keys, date_col).agg(*aggs)


def ols_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of ``y`` on ``x`` as an aggregate; NULL below two distinct ``x``.

    Uses the closed form over exact integer sums, so it does not depend on row order.
    """
    n = F.count(y).cast("double")
    sx = F.sum(F.when(y.isNotNull(), x)).cast("double")
    sxx = F.sum(F.when(y.isNotNull(), x * x)).cast("double")
    sy = F.sum(y).cast("double")
    sxy = F.sum(x * y).cast("double")
    den = n * sxx - sx * sx
    return F.when(den > 0, (n * sxy - sx * sy) / den)


def peak_to_median(value: Column, exact: bool = True, accuracy: int = 10000) -> Column:
    """Largest value over the median, as an aggregate; NULL when the median is 0.

    ``exact`` uses the exact median (middle pair averaged); otherwise an approximate median that
    is one of the values, with rank error at most ``1/accuracy`` of the count.
    """
    med = F.median(value) if exact else F.percentile_approx(value, 0.5, accuracy)
    return ratio(F.max(value), med)


def half_life(daily: DataFrame, keys: Sequence[str], value: str, cutoff=None, origin: str = "first",
              date_col: str = "date", name: str = "half_life") -> DataFrame:
    """Half-life of a non-negative daily series, per key.

    Let F and L be the first and last dates present, T the total. The crossing day X is the latest
    date whose suffix sum (X to L) is at least T/2. ``origin="first"`` gives days from F to X;
    ``origin="cutoff"`` gives days from X to ``cutoff``. NULL when T <= 0. Days absent from the
    series count as zero, which never changes X, so no calendar fill is needed.
    """
    part = Window.partitionBy(*keys)
    suffix = part.orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (daily.withColumn("_suffix", F.sum(value).over(suffix))
                   .withColumn("_total", F.sum(value).over(part)))
    agg = marked.groupBy(*keys).agg(
        F.max("_total").alias("_total"),
        F.min(date_col).alias("_first"),
        F.max(F.when(F.col("_suffix") * 2 >= F.col("_total"), F.col(date_col))).alias("_cross"))
    if origin == "first":
        days = F.datediff("_cross", "_first")
    elif origin == "cutoff":
        cut = F.col(cutoff) if isinstance(cutoff, str) and cutoff in keys else as_date_col(cutoff)
        days = F.datediff(cut, F.col("_cross"))
    else:
        raise ValueError(f"origin must be 'first' or 'cutoff', not {origin!r}")
    return agg.select(*keys, F.when(F.col("_total") > 0, days.cast("double")).alias(name))


def counter_velocity(order: Column, counter: str, date_col: str, cutoff, days: int) -> Column:
    """Average step of a cumulative counter over the window: (last - first) / max(1, rows - 1).

    ``order`` is a struct giving the row order (first field the date); the first and last rows
    are the least and greatest of it within the window. 0.0 for one row, NULL with no row or a
    NULL counter at either end.
    """
    inside = in_window(date_col, cutoff, days)
    first = F.min(F.when(inside, order))
    last = F.max(F.when(inside, order))
    rows = F.count(F.when(inside, F.lit(1)))
    return ((last[counter] - first[counter]).cast("double")
            / F.greatest(F.lit(1), rows - 1).cast("double"))


def last_step(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column], value: str,
              name: str = "last_step") -> DataFrame:
    """Difference of ``value`` between the last row and the row just before it, per key.

    ``order_desc`` orders each key's rows newest first. A repeat of the last row counts as the
    row before it. NULL with one row or a NULL value. Spark keeps only the top two rows per key
    on each task before the shuffle (a window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    top2 = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return top2.groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) >= 2,
               (F.max(F.when(F.col("_rn") == 1, F.col(value)))
                - F.max(F.when(F.col("_rn") == 2, F.col(value)))).cast("double")).alias(name))


def dense_calendar(daily: DataFrame, keys: Sequence[str], value: str, date_col: str = "date",
                   observed: str = "observed") -> DataFrame:
    """Fill each key's series from its first to its last date: 0 and ``observed`` false on
    days without a row.

    ``daily`` holds at most one row per key and date. Each row, ordered within its key, also
    stands for the empty days up to the key's next row, so the gap-free series comes from one
    pass in the key's partition, without a calendar join.
    """
    nxt = F.lead("_obs").over(Window.partitionBy(*keys).orderBy("_obs"))
    spread = (daily.select(*keys, F.col(date_col).alias("_obs"), value)
                   .withColumn("_upto", F.coalesce(F.date_sub(nxt, 1), F.col("_obs")))
                   .withColumn("_d", F.explode(F.sequence(F.col("_obs"), F.col("_upto")))))
    own = F.col("_d") == F.col("_obs")
    zero = F.lit(0).cast(daily.schema[value].dataType)
    return spread.select(*keys, F.col("_d").alias(date_col),
                         F.when(own, F.coalesce(F.col(value), zero)).otherwise(zero).alias(value),
                         own.alias(observed))


def rolling_sums(daily: DataFrame, keys: Sequence[str], value: str, windows: Sequence[int],
                 start, end, date_col: str = "date", names: Sequence[str] | None = None) -> DataFrame:
    """Trailing sums for every key on every day D from ``start`` to ``end`` where the key has a
    row in the longest window ending D; a window without rows gives NULL.

    ``daily`` holds at most one row per key and date (see ``trailing_aggregates``).
    """
    names = list(names or [f"sum_{n}d" for n in windows])
    aggs = [(nm, "sum", value, n) for n, nm in zip(windows, names)]
    return trailing_aggregates(daily, keys, start, end, aggs, date_col)


_SLIDING = {"sum": F.sum, "min": F.min, "max": F.max, "list": F.collect_list}


def trailing_aggregates(daily: DataFrame, keys: Sequence[str], start, end, aggs: Sequence[tuple],
                        date_col: str = "date") -> DataFrame:
    """Trailing-window aggregates for every key on every day D from ``start`` to ``end`` on
    which the key has a row within the longest window ending D.

    ``daily`` holds at most one row per key and date. ``aggs`` lists ``(name, fn, column, days)``
    with ``fn`` one of sum, count, min, max, list: ``fn(column)`` over the key's rows dated in the
    ``days`` days ending D (over no rows: NULL, 0 for count, an empty array for list).

    Each key's rows are partitioned once. Every row then stands for the days from its date to
    the day before the key's next row, carrying its values only on its own date, so each calendar
    day appears exactly once and no calendar is built or joined. Counts and sums of whole numbers
    come from one running total per column: a window holds the total of its last day less the total of
    the day before its first, however long it is. Other aggregates, sums of fractions among them (their
    running totals would not be exact), go over each day's own frame in the same partitioning.
    Output: keys, ``date_col`` (the day D) and one column per aggregate.
    """
    longest = max(a[3] for a in aggs)
    start_c, end_c = as_date_col(start), as_date_col(end)
    whole = {c for _, fn, c, _ in aggs if fn == "count" or fn == "sum" and isinstance(daily.schema[c].dataType, T.IntegralType)}
    framed = {c for _, fn, c, _ in aggs if fn in ("min", "max", "list") or fn == "sum" and c not in whole}
    rows = (daily.where((F.col(date_col) <= end_c) & (F.col(date_col) >= F.date_sub(start_c, longest - 1)))
                 .select(*keys, F.col(date_col).alias("_obs"), *sorted(whole | framed)))
    by_key = Window.partitionBy(*keys).orderBy("_obs")
    upto = F.coalesce(F.date_sub(F.lead("_obs").over(by_key), 1), F.least(F.date_add("_obs", longest - 1), end_c))
    day, own = F.unix_date("_d"), F.col("_d") == F.col("_obs")
    spread = rows.select("*", upto.alias("_upto")).select("*", F.explode(F.sequence("_obs", "_upto")).alias("_d"))
    in_order = Window.partitionBy(*keys).orderBy(day)
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = {c for _, fn, c, _ in aggs if fn == "sum" and c in whole}
    totals = [F.count(F.when(own, F.col(c))).over(running).alias(f"_n_{c}") for c in sorted(whole)]
    totals += [F.coalesce(F.sum(F.when(own, F.col(c))).over(running), F.lit(0)).alias(f"_s_{c}") for c in sorted(summed)]
    carried = spread.select(*keys, "_d", "_obs", *[F.when(own, F.col(c)).alias(c) for c in sorted(framed)], *totals)

    def within(total: str, days: int) -> Column:
        before = F.max(total).over(in_order.rangeBetween(-days, -days))  # that one day's total, if there is such a day
        return F.col(total) - F.coalesce(before, F.lit(0))

    def aggregate(fn: str, c: str, days: int) -> Column:
        if fn == "count":
            return within(f"_n_{c}", days)
        if fn == "sum" and c in whole:
            return F.when(within(f"_n_{c}", days) > 0, within(f"_s_{c}", days))
        return _SLIDING[fn](F.col(c)).over(in_order.rangeBetween(-(days - 1), 0))
    out = carried.select(*keys, "_d", "_obs", *[aggregate(fn, c, n).alias(name) for name, fn, c, n in aggs])
    return (out.where((F.col("_d") >= start_c) & (F.datediff("_d", "_obs") < longest))
               .select(*keys, F.col("_d").alias(date_col), *[a[0] for a in aggs]))


def peak_to_median_of(values: Column) -> Column:
    """Largest value over the median (middle pair averaged) of an array; NULL for an empty one or a median of 0."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return ratio(F.array_max(values), middle / 2)


def half_life_of(days: Column, total: Column, date: str, value: str) -> Column:
    """``half_life`` of one window, given as an array of structs in date order and the total of their values: days
    from the first date to the crossing day. NULL when the total is not positive."""
    start = F.struct(F.lit(0).cast("long").alias("after"), F.lit(None).cast("date").alias("crossing"))

    def back(state: Column, d: Column) -> Column:
        after = state["after"] + d[value]
        return F.struct(after.alias("after"), F.coalesce(state["crossing"], F.when(after * 2 >= total, d[date])).alias("crossing"))
    crossing = F.aggregate(F.reverse(days), start, back)["crossing"]
    return F.when(total > 0, F.datediff(crossing, F.get(days, F.lit(0))[date]).cast("double"))


def explode_to_cutoffs(df: DataFrame, first: Column, last: Column, start, end, name: str = "cutoff",
                       days: Sequence[dt.date] | None = None) -> DataFrame:
    """Repeat each row once for every cutoff day from ``first`` to ``last`` (row-dependent
    bounds) clipped to ``start`` .. ``end``; rows with an empty range are dropped. Used where a
    statistic needs the whole window (medians, suffix sums), so each row is copied at most
    once per cutoff it falls in.

    ``days`` keeps only those cutoffs, and only those copies are made: the
    chosen days are numbered in date order on a calendar of the range (one row per day, so its
    size is bounded by the range and it is broadcast), each row's bounds become a range of
    numbers, and only that range is generated.
    """
    lo = F.greatest(first, as_date_col(start))
    hi = F.least(last, as_date_col(end))
    if days is None:
        return df.where(lo <= hi).withColumn(name, F.explode(F.sequence(lo, hi)))
    spark = df.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(as_date_col(start), F.date_add(as_date_col(end), 1))).alias("_day"))
    # Small by construction (one row per calendar day of the range): a single ordered pass.
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    chosen = F.col("_day").isin(list(days)).cast("int")
    numbered = (calendar.select("_day", chosen.alias("_chosen"))
                        .withColumn("_before", F.coalesce(F.sum("_chosen").over(running), F.lit(0))))
    index = F.broadcast(numbered.select("_day", "_before"))
    picks = F.broadcast(numbered.where(F.col("_chosen") == 1).select(F.col("_before").alias("_idx"),
                                                                     F.col("_day").alias(name)))
    ranged = (df.where(lo <= hi)
                .withColumn("_lo_day", lo).withColumn("_hi_day", F.date_add(hi, 1))
                .join(index.withColumnRenamed("_day", "_lo_day").withColumnRenamed("_before", "_lo"), "_lo_day")
                .join(index.withColumnRenamed("_day", "_hi_day").withColumnRenamed("_before", "_hi"), "_hi_day"))
    spread = (ranged.where(F.col("_lo") < F.col("_hi"))
                    .withColumn("_idx", F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1))))
    return spread.join(picks, "_idx").drop("_idx", "_lo", "_hi", "_lo_day", "_hi_day")
