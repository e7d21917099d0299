"""Social features: mention sums and acceleration, engagement means, burstiness and half-life.

A row's mentions are the four channel counts added together, a NULL count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, FeatureParams
from ..functions.columns import in_window, null_safe_total, ratio, sum_in_window
from ..operators import series

KEY = ["product_id"]
CHANNELS = ("tiktok_mentions", "ig_mentions", "yt_mentions", "reddit_mentions")


def mentions() -> F.Column:
    return null_safe_total(CHANNELS)


def social_accel(s7="social_sum_7d", s3="social_sum_3d") -> F.Column:
    return ratio(F.col(s3), F.col(s7) * 3.0 / 7.0).alias("social_accel_7to3")


def engagement_ratio_columns() -> list:
    return [ratio(F.col("social_engagement_avg_7d"), F.col("social_engagement_avg_30d")).alias("social_engagement_pct_7_vs_30"),
            ratio(F.col("social_engagement_avg_3d"), F.col("social_engagement_avg_7d")).alias("social_engagement_accel_7to3")]


def social_sums(social: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    longest = max(params.short_windows)
    names = [f"social_sum_{n}d" for n in params.short_windows]
    rows = social.where(in_window("date", cutoff, longest))
    out = rows.groupBy(*KEY).agg(*[sum_in_window(mentions(), "date", cutoff, n).cast("bigint").alias(nm)
                                   for n, nm in zip(params.short_windows, names)])
    return out.select(*KEY, *names, social_accel())


def engagement_means(social: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES,
                     has_engagement: bool = True) -> DataFrame:
    """Unweighted mean engagement rate per window and the growth ratios; all NULL when the feed
    has no engagement column."""
    longest = max(params.short_windows)
    rows = social.where(in_window("date", cutoff, longest))
    rate = F.col("engagement_rate") if has_engagement else F.lit(None).cast("double")
    names = [f"social_engagement_avg_{n}d" for n in params.short_windows]
    out = rows.groupBy(*KEY).agg(*[F.avg(F.when(in_window("date", cutoff, n), rate)).alias(nm)
                                   for n, nm in zip(params.short_windows, names)])
    return out.select(*KEY, *names, *engagement_ratio_columns())


def daily_social(social: DataFrame, keys=KEY) -> DataFrame:
    """Total mentions per product and date present, repeated rows counted."""
    return series.daily_totals(social, keys, mentions(), name="daily_mentions")


def burstiness(social: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES, exact: bool = True) -> DataFrame:
    """Peak day over median day of mentions in the trailing window; observed days only."""
    daily = daily_social(social.where(in_window("date", cutoff, params.burst_window)))
    return daily.groupBy(*KEY).agg(
        series.peak_to_median(F.col("daily_mentions"), exact=exact).alias("social_burstiness_90d"))


def half_life(social: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES, origin: str = "first",
              name: str = "social_half_life_90d") -> DataFrame:
    daily = daily_social(social.where(in_window("date", cutoff, params.burst_window)))
    return series.half_life(daily, KEY, "daily_mentions", cutoff=cutoff, origin=origin, name=name)


def dense_calendar(social: DataFrame) -> DataFrame:
    """Gap-free daily mentions per product from its first to its last date."""
    return series.dense_calendar(daily_social(social), KEY, "daily_mentions")


def rolling_sums_daily(social: DataFrame, start, end, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    return series.rolling_sums(daily_social(social), KEY, "daily_mentions", params.short_windows, start, end,
                               names=[f"social_sum_{n}d" for n in params.short_windows])


def social_features(social: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES,
                    has_engagement: bool = True) -> DataFrame:
    """All social features of the snapshot from one scan of the trailing 90 days.

    Rows are reduced to one per product and day (mentions, engagement sum and count) and
    hash-partitioned by product once; a window over each product's days gives the suffix sums
    of the half-life, and one per-product aggregation in the same partitioning gives sums,
    means, burstiness and the half-life crossing day. Output: products with a row in the 90-day
    window; the 30-day columns are NULL for those without a row in 30 days.
    """
    span = max(params.burst_window, *params.short_windows)
    rows = social.where(in_window("date", cutoff, span))
    rate = F.col("engagement_rate") if has_engagement else F.lit(None).cast("double")
    daily = (rows.groupBy(*KEY, "date")
                 .agg(F.sum(mentions()).alias("daily_mentions"), F.sum(rate).alias("rate_sum"),
                      F.count(rate).alias("rate_n"))
                 .repartition(*KEY))
    sums = [f"social_sum_{n}d" for n in params.short_windows]
    avgs = [f"social_engagement_avg_{n}d" for n in params.short_windows]
    in_burst = in_window("date", cutoff, params.burst_window)
    burst = F.when(in_burst, F.col("daily_mentions"))
    # Half-life: suffix sums of the burst window's days, newest first.
    suffix = (Window.partitionBy(*KEY).orderBy(F.col("date").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = daily.withColumn("_suffix", F.sum(burst).over(suffix))
    total = F.sum(burst)
    cross = F.max(F.when(in_burst & (F.col("_suffix") * 2 >= F.col("_burst_total")), F.col("date")))
    per_product = (marked.withColumn("_burst_total", F.sum(burst).over(Window.partitionBy(*KEY)))
                         .groupBy(*KEY).agg(
        *[sum_in_window(F.col("daily_mentions"), "date", cutoff, n).cast("bigint").alias(nm)
          for n, nm in zip(params.short_windows, sums)],
        *[ratio(sum_in_window(F.col("rate_sum"), "date", cutoff, n),
                sum_in_window(F.col("rate_n"), "date", cutoff, n)).alias(nm)
          for n, nm in zip(params.short_windows, avgs)],
        series.peak_to_median(burst).alias("social_burstiness_90d"),
        F.when(total > 0, F.datediff(cross, F.min(F.when(in_burst, F.col("date")))).cast("double"))
         .alias("social_half_life_90d")))
    return per_product.select(*KEY, *sums, social_accel(), *avgs, *engagement_ratio_columns(),
                              "social_burstiness_90d", "social_half_life_90d")


_MENTIONS = ("coalesce(tiktok_mentions, 0) + coalesce(ig_mentions, 0) + coalesce(yt_mentions, 0)"
             " + coalesce(reddit_mentions, 0)")

SOCIAL_SUMS_SQL = f"""
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
s AS (SELECT product_id,
  CAST(sum({_MENTIONS}) AS BIGINT) AS social_sum_30d,
  CAST(sum(CASE WHEN date >= c - 6 THEN {_MENTIONS} END) AS BIGINT) AS social_sum_7d,
  CAST(sum(CASE WHEN date >= c - 2 THEN {_MENTIONS} END) AS BIGINT) AS social_sum_3d
  FROM social_mention_history, c WHERE date BETWEEN c - 29 AND c GROUP BY product_id)
SELECT *, CAST(social_sum_3d AS DOUBLE) / nullif(CAST(social_sum_7d AS DOUBLE) * 3 / 7, 0) AS social_accel_7to3 FROM s
"""

ENGAGEMENT_MEANS_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
s AS (SELECT product_id,
  avg(engagement_rate) AS social_engagement_avg_30d,
  avg(CASE WHEN date >= c - 6 THEN engagement_rate END) AS social_engagement_avg_7d,
  avg(CASE WHEN date >= c - 2 THEN engagement_rate END) AS social_engagement_avg_3d
  FROM social_mention_history, c WHERE date BETWEEN c - 29 AND c GROUP BY product_id)
SELECT *, social_engagement_avg_7d / nullif(social_engagement_avg_30d, 0) AS social_engagement_pct_7_vs_30,
  social_engagement_avg_3d / nullif(social_engagement_avg_7d, 0) AS social_engagement_accel_7to3 FROM s
"""

DAILY_SOCIAL_ROLLUP_SQL = f"""
SELECT product_id, date, CAST(sum({_MENTIONS}) AS BIGINT) AS daily_mentions
FROM social_mention_history GROUP BY product_id, date
"""

_DAILY_90 = f"""
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
d AS (SELECT product_id, date, sum({_MENTIONS}) AS v FROM social_mention_history, c
      WHERE date BETWEEN c - 89 AND c GROUP BY product_id, date)"""

SOCIAL_BURSTINESS_SQL = _DAILY_90 + """
SELECT product_id, max(v) / nullif(median(v), 0) AS social_burstiness_90d FROM d GROUP BY product_id
"""

_HALF_LIFE = _DAILY_90 + """,
m AS (SELECT product_id, date, v,
        sum(v) OVER (PARTITION BY product_id ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS suf,
        sum(v) OVER (PARTITION BY product_id) AS t, min(date) OVER (PARTITION BY product_id) AS f FROM d),
x AS (SELECT product_id, max(t) AS t, max(f) AS f, max(CASE WHEN 2 * suf >= t THEN date END) AS x
      FROM m GROUP BY product_id)"""

SOCIAL_HALF_LIFE_SQL = _HALF_LIFE + """
SELECT product_id, CASE WHEN t > 0 THEN CAST(x - f AS DOUBLE) END AS social_half_life_90d FROM x
"""

SOCIAL_HALF_LIFE_FROM_CUTOFF_SQL = _HALF_LIFE + """
SELECT product_id, CASE WHEN t > 0 THEN CAST((SELECT c FROM c) - x AS DOUBLE) END AS social_half_life_days FROM x
"""

DENSE_SOCIAL_CALENDAR_SQL = f"""
WITH d AS (SELECT product_id, date, sum({_MENTIONS}) AS v FROM social_mention_history GROUP BY product_id, date),
g AS (SELECT product_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM d GROUP BY product_id)
SELECT g.product_id, g.date, CAST(coalesce(d.v, 0) AS BIGINT) AS daily_mentions, d.v IS NOT NULL AS observed
FROM g LEFT JOIN d ON d.product_id = g.product_id AND d.date = g.date
"""

ROLLING_SOCIAL_SUMS_SQL = f"""
WITH b AS (SELECT min(date) AS s, max(date) AS e FROM social_mention_history),
d AS (SELECT product_id, date, sum({_MENTIONS}) AS v FROM social_mention_history GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
p AS (SELECT DISTINCT product_id FROM d)
SELECT p.product_id, days.day AS date,
  CAST(sum(d.v) AS BIGINT) AS social_sum_30d,
  CAST(sum(CASE WHEN d.date >= days.day - 6 THEN d.v END) AS BIGINT) AS social_sum_7d,
  CAST(sum(CASE WHEN d.date >= days.day - 2 THEN d.v END) AS BIGINT) AS social_sum_3d
FROM p CROSS JOIN days JOIN d ON d.product_id = p.product_id AND d.date BETWEEN days.day - 29 AND days.day
GROUP BY p.product_id, days.day
"""
