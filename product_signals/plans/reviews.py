"""Review features: velocity of the cumulative review counter and its last step.

Rows of a product are ordered by date, then ``loaded_at``, then ``total_reviews`` (NULL first),
then ``rating_avg``; "first" and "last" are the least and greatest rows in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, FeatureParams
from ..functions.columns import as_date_col, in_window, ratio
from ..operators import series

KEY = ["product_id"]


def row_order() -> F.Column:
    return F.struct("date", "loaded_at", "total_reviews", "rating_avg")


def row_order_desc() -> list:
    return [F.col("date").desc(), F.col("loaded_at").desc(),
            F.col("total_reviews").desc_nulls_last(), F.col("rating_avg").desc_nulls_last()]


def review_velocity(reviews: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Average counter step over the trailing 30, 7 and 3 days and the 3-day over 7-day ratio.

    One aggregation over the longest window: the window's first and last rows are the min and
    max of the row-order struct, combined map-side like any min/max.
    """
    longest = max(params.short_windows)
    rows = reviews.where(in_window("date", cutoff, longest))
    names = [f"rv_{n}d" for n in params.short_windows]
    out = rows.groupBy(*KEY).agg(*[
        series.counter_velocity(row_order(), "total_reviews", "date", cutoff, n).alias(nm)
        for n, nm in zip(params.short_windows, names)])
    return out.select(*KEY, *names, ratio(F.col("rv_3d"), F.col("rv_7d")).alias("rv_accel_7to3"))


def review_micro_delta(reviews: DataFrame, cutoff) -> DataFrame:
    """Counter change between each product's last two rows on or before the cutoff, however old."""
    rows = reviews.where(F.col("date") <= as_date_col(cutoff))
    return series.last_step(rows, KEY, row_order_desc(), "total_reviews", name="rv_micro")


def review_features(reviews: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Velocity and last step, one row per product with any review row on or before the cutoff."""
    return review_micro_delta(reviews, cutoff).join(review_velocity(reviews, cutoff, params), KEY, "left")


REVIEW_VELOCITY_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
r AS (SELECT r.*, c.c FROM review_history r, c WHERE r.date BETWEEN c.c - 29 AND c.c),
o AS (SELECT product_id, w, total_reviews,
        row_number() OVER (PARTITION BY product_id, w ORDER BY date, loaded_at, total_reviews NULLS FIRST,
                           rating_avg NULLS FIRST) AS asc_rn,
        row_number() OVER (PARTITION BY product_id, w ORDER BY date DESC, loaded_at DESC,
                           total_reviews DESC NULLS LAST, rating_avg DESC NULLS LAST) AS desc_rn,
        count(*) OVER (PARTITION BY product_id, w) AS n
      FROM (SELECT *, 30 AS w FROM r UNION ALL SELECT *, 7 FROM r WHERE date >= c - 6
            UNION ALL SELECT *, 3 FROM r WHERE date >= c - 2)),
v AS (SELECT product_id, w,
        CAST(max(CASE WHEN desc_rn = 1 THEN total_reviews END) - max(CASE WHEN asc_rn = 1 THEN total_reviews END)
             AS DOUBLE) / greatest(1, max(n) - 1) AS rv
      FROM o GROUP BY product_id, w),
p AS (SELECT product_id, max(CASE WHEN w = 30 THEN rv END) AS rv_30d, max(CASE WHEN w = 7 THEN rv END) AS rv_7d,
        max(CASE WHEN w = 3 THEN rv END) AS rv_3d FROM v GROUP BY product_id)
SELECT product_id, rv_30d, rv_7d, rv_3d, rv_3d / nullif(rv_7d, 0) AS rv_accel_7to3 FROM p
"""

REVIEW_MICRO_DELTA_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
o AS (SELECT product_id, total_reviews,
        row_number() OVER (PARTITION BY product_id ORDER BY date DESC, loaded_at DESC,
                           total_reviews DESC NULLS LAST, rating_avg DESC NULLS LAST) AS rn
      FROM review_history, c WHERE date <= c.c)
SELECT product_id, CASE WHEN count(*) >= 2 THEN
  CAST(max(CASE WHEN rn = 1 THEN total_reviews END) - max(CASE WHEN rn = 2 THEN total_reviews END) AS DOUBLE)
  END AS rv_micro
FROM o WHERE rn <= 2 GROUP BY product_id
"""
