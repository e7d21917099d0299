"""The point-in-time feature snapshot: one row per product at one cutoff.

The spine is the set of products with a search row in the 30 days ending at the cutoff. Each
feature group is one per-product aggregate over one source, and the groups are left-joined onto
the spine. Every group comes out hash-partitioned by ``product_id``, so the joins reuse that
partitioning; adaptive execution may broadcast a group whose measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, DEFAULT_READINESS, FeatureParams, ReadinessParams
from ..operators.cutoff import resolve_cutoff
from ..sources.schemas import FEATURE_COLUMNS, FEATURE_NAMES
from ..sources.tables import Tables
from . import economics, listing, reviews, search, social

KEY = ["product_id"]


def finalize(features: DataFrame, cutoff) -> DataFrame:
    """Stamp the cutoff and fix every column to its declared type and order; NaN becomes NULL."""
    out = features.withColumn("date", cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("date"))
    cols = []
    for name, dtype in FEATURE_COLUMNS:
        c = F.col(name).cast(dtype)
        if dtype.typeName() == "double":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return out.select(*cols)


def product_features(tables: Tables, cutoff=None, params: FeatureParams = DEFAULT_FEATURES,
                     readiness: ReadinessParams = DEFAULT_READINESS) -> DataFrame:
    """Build the 40-column snapshot at ``cutoff`` (default: the latest search date)."""
    srch = tables.search
    cutoff = resolve_cutoff(srch, cutoff)
    trend = search.search_features(srch, cutoff, params)
    rev = reviews.review_features(tables.reviews, cutoff, params)
    soc = social.social_features(tables.social, cutoff, params, has_engagement=tables.social_has_engagement())
    # One pass over the click-cost estimates gives the newest value and both look-backs.
    cpc = economics.cpc_asof_deltas(tables.ppc, cutoff, params)
    econ = economics.unit_economics(tables.costs, tables.fees, tables.pricing, tables.ppc, cutoff, params,
                                    ppc_now=cpc.select(*KEY, F.col("cpc_p70_now").alias("cpc_p70")))
    deltas = cpc.select(*KEY, "cpc_delta_7d", "cpc_delta_14d")
    ready = listing.readiness_checks(tables.readiness, cutoff, readiness, params)
    comp = listing.competition_share(tables.competition, cutoff)
    feats = trend
    for group in (rev, soc, econ, deltas, ready, comp):
        feats = feats.join(group, KEY, "left")
    feats = feats.withColumn("p70_within_mos", F.coalesce(F.col("p70_within_mos"), F.lit(False)))
    return finalize(feats, cutoff)


def snapshot_preview(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` products by id, each with the snapshot's total row count.

    The count is one aggregate returning a single number; the top ``n`` rows are taken per task
    before merging, so neither step moves the snapshot through one task.
    """
    total = snapshot.count()
    head = snapshot.orderBy(F.col("product_id").asc()).limit(n)
    return head.select(*FEATURE_NAMES, F.lit(total).cast("bigint").alias("snapshot_rows"))


__all__ = ["product_features", "finalize", "snapshot_preview"]


def _features_sql() -> str:
    parts = {
        "ts": search.TREND_SUMS_SQL, "tm": search.TREND_MOMENTUM_SQL, "sl": search.TREND_SLOPE_SQL,
        "se": search.SEASONALITY_SQL, "rv": reviews.REVIEW_VELOCITY_SQL, "rm": reviews.REVIEW_MICRO_DELTA_SQL,
        "ss": social.SOCIAL_SUMS_SQL, "en": social.ENGAGEMENT_MEANS_SQL, "bu": social.SOCIAL_BURSTINESS_SQL,
        "hl": social.SOCIAL_HALF_LIFE_SQL, "ue": economics.UNIT_ECONOMICS_SQL, "cd": economics.CPC_ASOF_DELTAS_SQL,
        "rc": listing.READINESS_CHECKS_SQL, "cs": listing.COMPETITION_SHARE_SQL,
    }
    joins = "\n".join(f"LEFT JOIN ({sql}) {alias} USING (product_id)" for alias, sql in parts.items() if alias != "ts")
    return f"""
SELECT product_id, trend_sum_30d, trend_sum_7d, trend_sum_3d, trend_pct_7_vs_30_norm, trend_pct_3_vs_7_norm,
  trend_accel_7to3, trend_slope_90d, seasonality_score_12m, rv_30d, rv_7d, rv_3d, rv_accel_7to3, rv_micro,
  social_sum_30d, social_sum_7d, social_sum_3d, social_accel_7to3, social_engagement_avg_30d,
  social_engagement_avg_7d, social_engagement_avg_3d, social_engagement_pct_7_vs_30, social_engagement_accel_7to3,
  social_burstiness_90d, social_half_life_90d, asp_7d, unit_margin_pre_ads, breakeven_cpc, cpc_p70, mos_cpc_ratio,
  cpc_delta_7d, cpc_delta_14d, readiness_images_ok, readiness_video_ok, readiness_coverage_ok, readiness_pass,
  readiness_cvr_uplift_pct, sov_top_competitors, coalesce(p70_within_mos, false) AS p70_within_mos,
  (SELECT max(date) FROM search_trend_history) AS date
FROM ({parts["ts"]}) ts
{joins}
"""


# Reference SQL (DuckDB) for the snapshot at the latest search date, composed of the
# per-feature reference queries.
PRODUCT_FEATURES_SQL = _features_sql()

THRESHOLD_GATES_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL})
SELECT product_id, unit_margin_pre_ads, mos_cpc_ratio, coalesce(mos_cpc_ratio >= 1.15, false) AS mos_gate_ok,
  coalesce(unit_margin_pre_ads >= 8.0, false) AS margin_gate_ok,
  coalesce(mos_cpc_ratio >= 1.15, false) AND coalesce(unit_margin_pre_ads >= 8.0, false) AS passes_gates FROM f
"""

SNAPSHOT_PREVIEW_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL})
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM f) AS snapshot_rows FROM f ORDER BY product_id LIMIT 5
"""


def features_sql_at(day_expr: str) -> str:
    """The snapshot reference SQL at the cutoff given by a DuckDB date expression."""
    return (PRODUCT_FEATURES_SQL
            .replace("(SELECT max(date) FROM search_trend_history)", f"({day_expr})")
            .replace("SELECT max(date) AS c FROM search_trend_history", f"SELECT {day_expr} AS c"))


# The history after appending the snapshots of the last three search dates and republishing
# the middle one: exactly one copy of each.
FEATURE_HISTORY_UPSERT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({features_sql_at(f'(SELECT max(date) - {back} FROM search_trend_history)')})"
    for back in (2, 1, 0))
