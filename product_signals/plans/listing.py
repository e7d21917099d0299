"""Listing readiness and competition: current state per product and the checks derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, DEFAULT_READINESS, FeatureParams, ReadinessParams
from ..operators import asof

KEY = ["product_id"]
STATE_ORDER = ["date", "loaded_at"]


def latest_readiness(readiness: DataFrame, cutoff) -> DataFrame:
    return asof.latest_row(readiness, KEY, STATE_ORDER, cutoff)


def latest_competition(competition: DataFrame, cutoff) -> DataFrame:
    return asof.latest_row(competition, KEY, STATE_ORDER, cutoff)


def readiness_check_columns(th: ReadinessParams = DEFAULT_READINESS,
                            params: FeatureParams = DEFAULT_FEATURES) -> list:
    """Checks over one readiness row.

    A missing image count or video flag fails its check; missing coverage leaves its check NULL.
    A threshold set to ``None`` makes its check NULL. The pass flag is NULL when any check is
    NULL (even if another check failed), else all three checks hold.
    """
    null_bool = F.lit(None).cast("boolean")
    images_ok = (null_bool if th.min_images is None
                 else F.coalesce(F.col("images_count") >= F.lit(th.min_images), F.lit(False)))
    if th.require_video is None:
        video_ok = null_bool
    elif th.require_video:
        video_ok = F.coalesce(F.col("has_video"), F.lit(False))
    else:
        video_ok = F.lit(True)
    coverage_ok = (null_bool if th.keyword_coverage_min is None
                   else F.col("keyword_coverage_pct") >= F.lit(th.keyword_coverage_min))
    checks = [images_ok, video_ok, coverage_ok]
    any_null = checks[0].isNull() | checks[1].isNull() | checks[2].isNull()
    passed = F.when(~any_null, checks[0] & checks[1] & checks[2])
    uplift = F.when(F.coalesce(F.col("has_video"), F.lit(False)), F.lit(params.video_uplift)).otherwise(F.lit(0.0))
    return [images_ok.alias("readiness_images_ok"), video_ok.alias("readiness_video_ok"),
            coverage_ok.alias("readiness_coverage_ok"), passed.alias("readiness_pass"),
            uplift.alias("readiness_cvr_uplift_pct")]


def readiness_checks(readiness: DataFrame, cutoff, th: ReadinessParams = DEFAULT_READINESS,
                     params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Is each listing ready to advertise, from its newest readiness row as of the cutoff."""
    return latest_readiness(readiness, cutoff).select(*KEY, *readiness_check_columns(th, params))


def competition_share(competition: DataFrame, cutoff) -> DataFrame:
    return latest_competition(competition, cutoff).select(*KEY, "sov_top_competitors")


_LATEST = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
o AS (SELECT t.*, row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS rn
      FROM {table} t, c WHERE t.date <= c.c)
SELECT {cols} FROM o WHERE rn = 1
"""

LATEST_READINESS_SQL = _LATEST.format(
    table="retail_readiness_scores",
    order="date DESC, loaded_at DESC, images_count DESC NULLS LAST, has_video DESC NULLS LAST, "
          "aplus_score DESC NULLS LAST, keyword_coverage_pct DESC NULLS LAST",
    cols="product_id, date, images_count, has_video, aplus_score, keyword_coverage_pct, loaded_at")

LATEST_COMPETITION_SQL = _LATEST.format(
    table="keyword_competition_stats",
    order="date DESC, loaded_at DESC, sov_top_competitors DESC NULLS LAST, "
          "top10_competitor_reviews_avg DESC NULLS LAST, ppc_intensity_score DESC NULLS LAST, "
          "parity_risk DESC NULLS LAST",
    cols="product_id, date, sov_top_competitors, top10_competitor_reviews_avg, ppc_intensity_score, "
         "parity_risk, loaded_at")

READINESS_CHECKS_SQL = f"""
WITH l AS ({LATEST_READINESS_SQL}),
k AS (SELECT product_id, coalesce(images_count >= 7, false) AS i, coalesce(has_video, false) AS v,
        keyword_coverage_pct >= 0.9 AS c, has_video FROM l)
SELECT product_id, i AS readiness_images_ok, v AS readiness_video_ok, c AS readiness_coverage_ok,
  CASE WHEN c IS NULL THEN NULL ELSE i AND v AND c END AS readiness_pass,
  CASE WHEN has_video THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END AS readiness_cvr_uplift_pct FROM k
"""

COMPETITION_SHARE_SQL = f"""
SELECT product_id, sov_top_competitors FROM ({LATEST_COMPETITION_SQL})
"""
