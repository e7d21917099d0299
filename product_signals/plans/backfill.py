"""The feature snapshot at every day of a date range, in one distributed pass.

Building one snapshot per day would rescan every table once per day. Instead each source is
reduced once to one row per product and day, and every feature is computed for all cutoffs D
at once:

* trailing sums, counts and means, first and last rows, medians and half-lives are windows over each
  product's calendar, whole-number sums from running totals (``series.trailing_aggregates``);
* newest-row state (costs, fees, click costs, readiness, competition) is carried forward day by
  day (``asof.latest_row_each_day``);
* monthly buckets copy each month to the cutoffs whose year contains it.

A row for product p on day D uses only rows dated on or before D, and equals the single-cutoff
snapshot at D. Every intermediate is keyed by product, so a product with many raw rows is
reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, DEFAULT_READINESS, FeatureParams, ReadinessParams
from ..functions.columns import as_date_col, ratio
from ..operators import asof, series
from ..sources.tables import Tables
from . import economics, listing, reviews, search, social
from .snapshot import finalize

KEY = ["product_id"]
PD = ["product_id", "date"]


def _search_daily(search_rows: DataFrame) -> DataFrame:
    return series.daily_totals(search_rows, KEY, F.col("search_volume"), name="v")


def trend_daily(search_rows: DataFrame, start, end, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Trailing search sums, momentum and 90-day slope per product and day; the snapshot spine."""
    s30, s7, s3 = params.short_windows
    daily = _search_daily(search_rows).withColumn("x", F.datediff(F.col("date"), as_date_col(start)).cast("long"))
    daily = daily.withColumn("xx", F.col("x") * F.col("x")).withColumn("xv", F.col("x") * F.col("v"))
    aggs = [(f"trend_sum_{n}d", "sum", "v", n) for n in params.short_windows]
    aggs += [(f"_n{n}", "count", "v", n) for n in params.short_windows]
    w = params.slope_window
    aggs += [("_sn", "count", "v", w), ("_sx", "sum", "x", w), ("_sxx", "sum", "xx", w), ("_sy", "sum", "v", w),
             ("_sxy", "sum", "xv", w)]
    rolled = series.trailing_aggregates(daily, KEY, start, end, aggs)
    n, sx, sxx, sy, sxy = (F.col(c).cast("double") for c in ("_sn", "_sx", "_sxx", "_sy", "_sxy"))
    den = n * sxx - sx * sx
    out = rolled.where(F.col(f"_n{s30}") > 0).select(
        *PD, *[F.col(f"trend_sum_{k}d") for k in params.short_windows],
        F.when(den > 0, (n * sxy - sx * sy) / den).alias("trend_slope_90d"))
    return out.select(*PD, *[f"trend_sum_{k}d" for k in params.short_windows], *search.momentum_columns(),
                      "trend_slope_90d")


def _only(df: DataFrame, days: list[dt.date] | None) -> DataFrame:
    """Keep rows whose ``date`` is one of ``days``."""
    return df if days is None else df.where(F.col("date").isin(days))


def with_group(rows: DataFrame, group: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``group`` on the same product and day.

    A group carries its state to every day, so it holds far more rows than the size of its files
    suggests. Both sides are therefore sorted and merged: a broadcast, which that size would
    otherwise bring about, passes every row of the group through the driver's memory."""
    return rows.join(group.hint("merge"), PD, how)


def seasonality_daily(search_rows: DataFrame, start, end, params: FeatureParams = DEFAULT_FEATURES,
                      days: list[dt.date] | None = None) -> DataFrame:
    """Seasonality per product and cutoff D over the year D-364 .. D.

    The year's buckets are the partial month holding D-364, the whole months after it and the
    partial month holding D. Whole-month totals are computed once; each daily row is copied only
    to the cutoffs whose first or last bucket it falls in (at most one month of cutoffs each).
    """
    span = params.season_window
    daily = _search_daily(search_rows).withColumn("m", F.trunc("date", "month"))
    month_end = F.last_day(F.col("m"))
    whole = (daily.groupBy(*KEY, "m").agg(F.sum("v").alias("v"))
                  .transform(lambda d: series.explode_to_cutoffs(
                      d, F.date_add(F.last_day(F.col("m")), 1), F.date_add(F.col("m"), span - 2), start, end,
                      days=days)))
    first = series.explode_to_cutoffs(daily, F.date_add(F.col("m"), span - 1), F.date_add(F.col("date"), span - 1),
                                      start, end, days=days)
    last = series.explode_to_cutoffs(daily, F.col("date"), month_end, start, end, days=days)
    buckets = (whole.select(*KEY, "cutoff", "m", "v")
                    .unionByName(first.select(*KEY, "cutoff", "m", "v"))
                    .unionByName(last.select(*KEY, "cutoff", "m", "v"))
                    .groupBy(*KEY, "cutoff", "m").agg(F.sum("v").alias("month_volume")))
    return (search.seasonality_from_monthly(buckets, keys=[*KEY, "cutoff"], params=params)
                  .withColumnRenamed("cutoff", "date"))


def review_daily(review_rows: DataFrame, start, end, params: FeatureParams = DEFAULT_FEATURES,
                 days: list[dt.date] | None = None) -> DataFrame:
    """Review velocity and last step per product and day."""
    order = reviews.row_order()
    per_day = review_rows.groupBy(*PD).agg(F.count(F.lit(1)).alias("cnt"), F.min(order).alias("first"),
                                           F.max(order).alias("last"))
    aggs = []
    for n in params.short_windows:
        aggs += [(f"_f{n}", "min", "first", n), (f"_l{n}", "max", "last", n), (f"_c{n}", "sum", "cnt", n)]
    rolled = series.trailing_aggregates(per_day, KEY, start, end, aggs)
    vel = rolled.select(*PD, *[
        F.when(F.col(f"_c{n}") > 0,
               (F.col(f"_l{n}.total_reviews") - F.col(f"_f{n}.total_reviews")).cast("double")
               / F.greatest(F.lit(1), F.col(f"_c{n}") - 1).cast("double")).alias(f"rv_{n}d")
        for n in params.short_windows])
    vel = vel.select(*PD, *[f"rv_{n}d" for n in params.short_windows],
                     ratio(F.col("rv_3d"), F.col("rv_7d")).alias("rv_accel_7to3"))
    # Last step as of each observed day: the day's last row minus the row before it (the day's
    # second row, else the previous day's last row), then carried forward to every cutoff.
    w_day = Window.partitionBy(*PD).orderBy(*reviews.row_order_desc())
    top2 = (review_rows.where(F.col("date") <= as_date_col(end))
                       .withColumn("_rn", F.row_number().over(w_day)).where(F.col("_rn") <= 2)
                       .groupBy(*PD).agg(F.count(F.lit(1)).alias("k"),
                                         F.max(F.when(F.col("_rn") == 1, F.col("total_reviews"))).alias("t1"),
                                         F.max(F.when(F.col("_rn") == 2, F.col("total_reviews"))).alias("t2")))
    w_obs = Window.partitionBy(*KEY).orderBy("date")
    steps = top2.select(
        *PD,
        F.when(F.col("k") >= 2, (F.col("t1") - F.col("t2")).cast("double"))
         .when(F.lag("date").over(w_obs).isNotNull(), (F.col("t1") - F.lag("t1").over(w_obs)).cast("double"))
         .alias("rv_micro"))
    micro = asof.latest_row_each_day(steps, KEY, ["date"], start, end).drop("source_date")
    return with_group(_only(micro, days), _only(vel, days))


def social_daily(social_rows: DataFrame, start, end, params: FeatureParams = DEFAULT_FEATURES,
                 has_engagement: bool = True, days: list[dt.date] | None = None) -> DataFrame:
    """Social sums, engagement means, burstiness and half-life per product and day."""
    rate = F.col("engagement_rate") if has_engagement else F.lit(None).cast("double")
    daily = social_rows.groupBy(*PD).agg(F.sum(social.mentions()).alias("v"), F.sum(rate).alias("rs"),
                                         F.count(rate).alias("rn"))
    daily = daily.withColumn("_day", F.struct("date", "v"))
    aggs = [("_days", "list", "_day", params.burst_window), ("_total", "sum", "v", params.burst_window)]
    for n in params.short_windows:
        aggs += [(f"social_sum_{n}d", "sum", "v", n), (f"_rs{n}", "sum", "rs", n), (f"_rn{n}", "sum", "rn", n)]
    rolled = _only(series.trailing_aggregates(daily, KEY, start, end, aggs), days)
    sums = rolled.select(
        *PD, *[F.col(f"social_sum_{n}d").cast("bigint").alias(f"social_sum_{n}d") for n in params.short_windows],
        *[ratio(F.col(f"_rs{n}"), F.col(f"_rn{n}")).alias(f"social_engagement_avg_{n}d") for n in params.short_windows],
        series.peak_to_median_of(F.col("_days.v")).alias("social_burstiness_90d"), series.half_life_of(F.col("_days"), F.col("_total"), "date", "v").alias("social_half_life_90d"))
    return sums.select(*PD, *[f"social_sum_{n}d" for n in params.short_windows], social.social_accel(),
                       *[f"social_engagement_avg_{n}d" for n in params.short_windows], *social.engagement_ratio_columns(),
                       "social_burstiness_90d", "social_half_life_90d")


def economics_daily(t: Tables, start, end, params: FeatureParams = DEFAULT_FEATURES,
                    days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Unit economics and click-cost deltas per product and day."""
    pr = t.pricing.groupBy(*PD).agg(F.sum("price").alias("ps"), F.count("price").alias("pn"),
                                    F.count(F.lit(1)).alias("rows"))
    asp = series.trailing_aggregates(pr, KEY, start, end, [("_ps", "sum", "ps", params.price_window),
                                                           ("_pn", "sum", "pn", params.price_window)])
    asp = asp.select(*PD, ratio(F.col("_ps"), F.col("_pn")).alias("asp_7d"))
    costs = asof.latest_row_each_day(t.costs, KEY, economics.STATE_ORDER, start, end) \
        .select(*PD, "cogs", "freight", "landed", "returns_cost", "promo_drag")
    fees = asof.latest_row_each_day(t.fees, KEY, economics.STATE_ORDER, start, end) \
        .select(*PD, "fba_fee", "referral_fee_pct")
    lb7, lb14 = params.cpc_lookbacks
    ppc = asof.latest_row_each_day(t.ppc, KEY, economics.PPC_ORDER, F.date_sub(as_date_col(start), lb14), end) \
        .select(*PD, "cpc_p70")
    now = _only(ppc.where(F.col("date") >= as_date_col(start)), days)
    inputs = _only(costs, days)
    for group in (_only(fees, days), _only(asp, days), now):
        inputs = with_group(inputs, group)
    cols = economics.economics_columns(params)
    econ = inputs.select(*PD, "asp_7d", cols["unit_margin"].alias("unit_margin_pre_ads"),
                         cols["breakeven_cpc"].alias("breakeven_cpc"), "cpc_p70",
                         cols["mos_cpc_ratio"].alias("mos_cpc_ratio"), cols["p70_within_mos"].alias("p70_within_mos"))
    ago = [_only(ppc.select("product_id", F.date_add("date", lb).alias("date"), F.col("cpc_p70").alias(f"_p{lb}")), days)
           for lb in (lb7, lb14)]
    deltas = (with_group(with_group(now, ago[0]), ago[1])
                 .select(*PD, (F.col("cpc_p70") - F.col(f"_p{lb7}")).alias("cpc_delta_7d"),
                         (F.col("cpc_p70") - F.col(f"_p{lb14}")).alias("cpc_delta_14d")))
    return econ, deltas


def listing_daily(t: Tables, start, end, th: ReadinessParams = DEFAULT_READINESS,
                  params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    ready = asof.latest_row_each_day(t.readiness, KEY, listing.STATE_ORDER, start, end)
    checks = ready.select(*PD, *listing.readiness_check_columns(th, params))
    comp = asof.latest_row_each_day(t.competition, KEY, listing.STATE_ORDER, start, end) \
        .select(*PD, "sov_top_competitors")
    return checks, comp


def product_features_daily(t: Tables, start, end, params: FeatureParams = DEFAULT_FEATURES,
                           readiness: ReadinessParams = DEFAULT_READINESS, days: DataFrame | None = None) -> DataFrame:
    """The snapshot for every cutoff day from ``start`` to ``end``, keyed by product and date.

    ``days`` (a DataFrame with a ``date`` column) limits the output, and the whole-window
    statistics behind it, to those cutoff days. They become literals: there is at most one for each day of the range."""
    if days is not None:
        days = [r[0] for r in days.select("date").where(F.col("date").between(as_date_col(start), as_date_col(end))).distinct().orderBy("date").collect()]
    lookback = max(params.season_window, params.slope_window, params.burst_window, *params.short_windows)
    first_needed = F.date_sub(as_date_col(start), lookback - 1)
    srch = t.search.where(F.col("date").between(first_needed, as_date_col(end)))
    spine = trend_daily(srch, start, end, params)
    season = seasonality_daily(srch, start, end, params, days)
    rev = review_daily(t.reviews.where(F.col("date") <= as_date_col(end)), start, end, params, days)
    soc = social_daily(t.social.where(F.col("date").between(first_needed, as_date_col(end))), start, end, params,
                       has_engagement=t.social_has_engagement(), days=days)
    econ, deltas = economics_daily(t, start, end, params, days)
    checks, comp = listing_daily(t, start, end, readiness, params)
    feats = _only(spine, days)
    for group in (season, rev, soc, econ, deltas, _only(checks, days), _only(comp, days)):
        feats = with_group(feats, group)
    feats = feats.withColumn("p70_within_mos", F.coalesce(F.col("p70_within_mos"), F.lit(False)))
    return finalize(feats, F.col("date"))
