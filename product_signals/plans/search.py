"""Search-demand features: trailing sums, momentum, 90-day slope and 12-month seasonality.

Inputs are rows of ``search_trend_history`` (product, keyword, date, volume). Keywords are never
merged or normalised; a NULL volume counts as 0 and repeated or restated rows count as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, FeatureParams
from ..functions.columns import as_date_col, in_window, ratio, sum_in_window, window_start
from ..operators import series

KEY = ["product_id"]


def volume() -> F.Column:
    """Search volume with NULL counted as 0."""
    return F.coalesce(F.col("search_volume"), F.lit(0))


def _sum_names(params: FeatureParams) -> list[str]:
    return [f"trend_sum_{n}d" for n in params.short_windows]


def trend_sums(search: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES, keys=KEY,
               value=None) -> DataFrame:
    """Search volume per product over the trailing windows (30, 7, 3 days by default).

    One row per product with a row in the longest window; a shorter window without rows is NULL.
    A single filtered scan and one aggregation, combined map-side before the shuffle.
    """
    longest = max(params.short_windows)
    value = volume() if value is None else value
    rows = search.where(in_window("date", cutoff, longest))
    return rows.groupBy(*keys).agg(*[
        sum_in_window(value, "date", cutoff, n).cast("bigint").alias(nm)
        for n, nm in zip(params.short_windows, _sum_names(params))])


def momentum_columns(s30="trend_sum_30d", s7="trend_sum_7d", s3="trend_sum_3d", prefix="trend") -> list:
    """Short-window rate over long-window rate (1.0 = flat) and the ratio of the two."""
    pct_7_30 = ratio(F.col(s7), F.col(s30) * 7.0 / 30.0)
    pct_3_7 = ratio(F.col(s3), F.col(s7) * 3.0 / 7.0)
    return [pct_7_30.alias(f"{prefix}_pct_7_vs_30_norm"),
            pct_3_7.alias(f"{prefix}_pct_3_vs_7_norm"),
            ratio(pct_3_7, pct_7_30).alias(f"{prefix}_accel_7to3")]


def trend_momentum(search: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    sums = trend_sums(search, cutoff, params)
    return sums.select("product_id", *momentum_columns())


def top_accelerating(search: DataFrame, cutoff, k: int = 20, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """The ``k`` products whose demand accelerates most (acceleration above 1.0), ranked.

    Spark takes the top ``k`` per task before merging, so only ``k`` rows per task move.
    """
    sums = trend_sums(search, cutoff, params)
    ranked = (sums.select("product_id", "trend_sum_30d", *momentum_columns())
                  .where(F.col("trend_accel_7to3") > 1.0)
                  .orderBy(F.col("trend_accel_7to3").desc(), F.col("product_id").asc())
                  .limit(k))
    w = Window.orderBy(F.col("trend_accel_7to3").desc(), F.col("product_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "trend_accel_7to3",
                         "trend_pct_3_vs_7_norm", "trend_pct_7_vs_30_norm", "trend_sum_30d")


def daily_search(search: DataFrame, keys=KEY) -> DataFrame:
    """Daily volume per product over all keywords, with the number of rows behind it."""
    return series.daily_totals(search, keys, F.col("search_volume"), name="daily_volume",
                               rows_name="keyword_rows")


def slope_from_daily(daily: DataFrame, cutoff, days: int, keys=KEY, value="daily_volume") -> DataFrame:
    """Least-squares slope of daily volume per calendar day over the window; observed days only."""
    rows = daily.where(in_window("date", cutoff, days))
    x = F.datediff(F.col("date"), as_date_col(cutoff) if not isinstance(cutoff, str) else F.col(cutoff))
    return rows.groupBy(*keys).agg(series.ols_slope(x, F.col(value)).alias("trend_slope_90d"))


def trend_slope(search: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    rows = search.where(in_window("date", cutoff, params.slope_window))
    return slope_from_daily(daily_search(rows), cutoff, params.slope_window)


def seasonality_from_monthly(monthly: DataFrame, keys=KEY, value="month_volume",
                             params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Largest monthly total over the median monthly total; NULL below the minimum number of
    months or at a median of 0. At most 13 months per product reach the median."""
    return monthly.groupBy(*keys).agg(
        F.when(F.count(value) >= params.season_min_months,
               series.peak_to_median(F.col(value))).alias("seasonality_score_12m"))


def monthly_search(rows: DataFrame, keys=KEY) -> DataFrame:
    return (rows.groupBy(*keys, F.trunc("date", "month").alias("month"))
                .agg(F.sum(volume()).alias("month_volume")))


def seasonality_score(search: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Peak month over typical month of search demand in the year ending at the cutoff.

    Calendar months are cut at the window start, so partial months count as they are and a year
    may span 13 buckets; months without rows are absent.
    """
    rows = search.where(in_window("date", cutoff, params.season_window))
    return seasonality_from_monthly(monthly_search(rows), params=params)


def distinct_keywords(search: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate number of distinct keyword strings per product over all history.

    A fixed-size HLL sketch per product and task is merged after the shuffle, so memory does not
    grow with the number of keywords. With 2^14 buckets the relative standard error is about
    0.8%, and small counts are held exactly in the sketch's list mode. The sketch passes over
    empty strings, so every keyword gets a first letter.
    """
    return search.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), "keyword"), lg_k)).cast("bigint").alias("keyword_count"))


def keyword_share_of_demand(search: DataFrame, cutoff, days: int = 30) -> DataFrame:
    """Each keyword's search volume over the trailing window and its share of the product's
    volume (keywords as exact strings). Sums are combined map-side per product and keyword, so a
    product tracking many keywords is spread over many tasks; the product totals are joined
    back on ``product_id`` and one of 32 groups of keywords, which spreads such a product again."""
    rows = search.where(in_window("date", cutoff, days))
    per_kw = rows.groupBy("product_id", "keyword").agg(F.sum(volume()).cast("bigint").alias("keyword_volume"))
    totals = per_kw.groupBy("product_id").agg(F.sum("keyword_volume").alias("product_volume"))
    per_kw = per_kw.withColumn("_group", F.pmod(F.xxhash64("keyword"), F.lit(32)).cast("int"))
    totals = totals.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(31))))
    return (per_kw.join(totals, ["product_id", "_group"])
                  .select("product_id", "keyword", "keyword_volume", "product_volume",
                          ratio(F.col("keyword_volume"), F.col("product_volume")).alias("share_of_demand")))


def search_features(search: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """All search features of the snapshot from one scan of the year ending at the cutoff.

    The year of rows is reduced to daily totals (map-side combined), the daily totals are
    hash-partitioned by product once, and everything else stays inside that partitioning: a
    window per product and month gives the monthly totals, and one per-product aggregation gives
    trailing sums, the slope and the peak-to-median of the months. Output: one row per product
    with a row in the longest short window.
    """
    longest = max(params.short_windows)
    span = max(params.season_window, params.slope_window, longest)
    year = search.where(in_window("date", cutoff, span))
    daily = series.daily_totals(year, KEY, F.col("search_volume"), name="daily_volume").repartition(*KEY)
    in_season = in_window("date", cutoff, params.season_window)
    month = Window.partitionBy(*KEY, F.trunc("date", "month"))
    marked = (daily.withColumn("_month_volume", F.sum(F.when(in_season, F.col("daily_volume"))).over(month))
                   .withColumn("_month_first", F.col("date") == F.min(F.when(in_season, F.col("date"))).over(month)))
    month_total = F.when(F.col("_month_first"), F.col("_month_volume"))
    x = F.datediff(F.col("date"), as_date_col(cutoff))
    in_slope = in_window("date", cutoff, params.slope_window)
    per_product = marked.groupBy(*KEY).agg(
        *[sum_in_window(F.col("daily_volume"), "date", cutoff, n).cast("bigint").alias(nm)
          for n, nm in zip(params.short_windows, _sum_names(params))],
        series.ols_slope(F.when(in_slope, x), F.when(in_slope, F.col("daily_volume"))).alias("trend_slope_90d"),
        F.when(F.count(month_total) >= params.season_min_months,
               series.peak_to_median(month_total)).alias("seasonality_score_12m"))
    spine = per_product.where(F.col(_sum_names(params)[0]).isNotNull())
    return spine.select(*KEY, *_sum_names(params), *momentum_columns(), "trend_slope_90d", "seasonality_score_12m")


# Reference SQL (DuckDB) for the search queries, over views named after the tables.
# Cutoff: the latest search date.
TREND_SUMS_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history)
SELECT product_id,
  CAST(sum(coalesce(search_volume, 0)) AS BIGINT) AS trend_sum_30d,
  CAST(sum(CASE WHEN date >= c - 6 THEN coalesce(search_volume, 0) END) AS BIGINT) AS trend_sum_7d,
  CAST(sum(CASE WHEN date >= c - 2 THEN coalesce(search_volume, 0) END) AS BIGINT) AS trend_sum_3d
FROM search_trend_history, c
WHERE date BETWEEN c - 29 AND c
GROUP BY product_id
"""

TREND_MOMENTUM_SQL = """
WITH s AS (""" + TREND_SUMS_SQL + """),
r AS (SELECT product_id,
  CAST(trend_sum_7d AS DOUBLE) / nullif(CAST(trend_sum_30d AS DOUBLE) * 7 / 30, 0) AS p730,
  CAST(trend_sum_3d AS DOUBLE) / nullif(CAST(trend_sum_7d AS DOUBLE) * 3 / 7, 0) AS p37 FROM s)
SELECT product_id, CAST(p730 AS DOUBLE) AS trend_pct_7_vs_30_norm, CAST(p37 AS DOUBLE) AS trend_pct_3_vs_7_norm,
  CAST(p37 / nullif(p730, 0) AS DOUBLE) AS trend_accel_7to3 FROM r
"""

TOP_ACCELERATING_SQL = """
WITH s AS (""" + TREND_SUMS_SQL + """),
r AS (SELECT product_id, trend_sum_30d,
  CAST(trend_sum_7d AS DOUBLE) / nullif(CAST(trend_sum_30d AS DOUBLE) * 7 / 30, 0) AS p730,
  CAST(trend_sum_3d AS DOUBLE) / nullif(CAST(trend_sum_7d AS DOUBLE) * 3 / 7, 0) AS p37 FROM s),
a AS (SELECT *, p37 / nullif(p730, 0) AS acc FROM r)
SELECT CAST(row_number() OVER (ORDER BY acc DESC, product_id ASC) AS INTEGER) AS rank, product_id,
  acc AS trend_accel_7to3, p37 AS trend_pct_3_vs_7_norm, p730 AS trend_pct_7_vs_30_norm, trend_sum_30d
FROM a WHERE acc > 1.0 ORDER BY acc DESC, product_id LIMIT 20
"""

DAILY_SEARCH_ROLLUP_SQL = """
SELECT product_id, date, CAST(sum(coalesce(search_volume, 0)) AS BIGINT) AS daily_volume,
  CAST(count(*) AS BIGINT) AS keyword_rows
FROM search_trend_history GROUP BY product_id, date
"""

TREND_SLOPE_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
d AS (SELECT product_id, date - c AS x, sum(coalesce(search_volume, 0)) AS y
      FROM search_trend_history, c WHERE date BETWEEN c - 89 AND c GROUP BY product_id, date, c)
SELECT product_id, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS trend_slope_90d
FROM d GROUP BY product_id
"""

SEASONALITY_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
m AS (SELECT product_id, date_trunc('month', date) AS m, sum(coalesce(search_volume, 0)) AS v
      FROM search_trend_history, c WHERE date BETWEEN c - 364 AND c GROUP BY product_id, date_trunc('month', date))
SELECT product_id, CASE WHEN count(*) >= 3 THEN max(v) / nullif(median(v), 0) END AS seasonality_score_12m
FROM m GROUP BY product_id
"""

DISTINCT_KEYWORDS_SQL = """
SELECT product_id, CAST(count(DISTINCT keyword) AS BIGINT) AS keyword_count
FROM search_trend_history GROUP BY product_id
"""

ROLLING_TREND_SUMS_SQL = """
WITH b AS (SELECT min(date) AS s, max(date) AS e FROM search_trend_history),
d AS (SELECT product_id, date, sum(coalesce(search_volume, 0)) AS v FROM search_trend_history GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
p AS (SELECT DISTINCT product_id FROM d)
SELECT p.product_id, days.day AS date,
  CAST(sum(d.v) AS BIGINT) AS trend_sum_30d,
  CAST(sum(CASE WHEN d.date >= days.day - 6 THEN d.v END) AS BIGINT) AS trend_sum_7d,
  CAST(sum(CASE WHEN d.date >= days.day - 2 THEN d.v END) AS BIGINT) AS trend_sum_3d
FROM p CROSS JOIN days JOIN d ON d.product_id = p.product_id AND d.date BETWEEN days.day - 29 AND days.day
GROUP BY p.product_id, days.day
"""

RESOLVE_CUTOFF_SQL = """
SELECT max(date) AS cutoff FROM search_trend_history
"""

KEYWORD_SHARE_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
k AS (SELECT product_id, keyword, CAST(sum(coalesce(search_volume, 0)) AS BIGINT) AS keyword_volume
      FROM search_trend_history, c WHERE date BETWEEN c - 29 AND c GROUP BY product_id, keyword)
SELECT product_id, keyword, keyword_volume, sum(keyword_volume) OVER (PARTITION BY product_id) AS product_volume,
  CAST(keyword_volume AS DOUBLE) / nullif(sum(keyword_volume) OVER (PARTITION BY product_id), 0) AS share_of_demand
FROM k
"""
