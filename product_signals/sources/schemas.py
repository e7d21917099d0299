"""Declared schemas of the raw product-research tables and of the feature snapshot.

Each table is a flat list of typed columns in the order the feeds write them. A column is
*required* when a row without it cannot be used; optional columns may hold NULL. The same
declarations drive typed reads (``sources.tables``) and validation (``sources.conform``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    required: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    # Multiplier-style defaults applied by validation when a value is missing.
    defaults: tuple[tuple[str, float], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def optional(self) -> list[str]:
        return [c.name for c in self.columns if not c.required]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def dtype(self, name: str) -> T.DataType:
        for c in self.columns:
            if c.name == name:
                return c.dtype
        raise KeyError(name)


S, D, L, F, B, TS = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _spec(name, cols, defaults=()):
    return TableSpec(name, tuple(ColumnSpec(*c) for c in cols), tuple(defaults))


SEARCH = _spec("search_trend_history", [
    ("product_id", S), ("keyword", S), ("date", D), ("search_volume", L), ("loaded_at", TS)])
REVIEWS = _spec("review_history", [
    ("product_id", S), ("date", D), ("total_reviews", L), ("rating_avg", F), ("loaded_at", TS)])
SOCIAL = _spec("social_mention_history", [
    ("product_id", S), ("date", D), ("tiktok_mentions", L), ("ig_mentions", L), ("yt_mentions", L),
    ("reddit_mentions", L), ("engagement_rate", F), ("loaded_at", TS)])
PRICING = _spec("marketplace_pricing", [
    ("product_id", S), ("date", D), ("marketplace", S), ("price", F), ("in_stock", B), ("loaded_at", TS)])
COSTS = _spec("costs", [
    ("product_id", S), ("date", D), ("cogs", F), ("freight", F), ("duties", F), ("returns_cost", F),
    ("promo_drag", F), ("landed", F, False), ("loaded_at", TS)])
FEES = _spec("fulfilment_fees", [
    ("product_id", S), ("date", D), ("fba_fee", F), ("referral_fee_pct", F), ("loaded_at", TS)])
PPC = _spec("ppc_estimates", [
    ("product_id", S), ("date", D), ("keyword", S), ("cpc_p50", F), ("cpc_p70", F), ("cpc_p90", F),
    ("click_share", F), ("loaded_at", TS)])
READINESS = _spec("retail_readiness_scores", [
    ("product_id", S), ("date", D), ("images_count", L), ("has_video", B), ("aplus_score", F),
    ("keyword_coverage_pct", F), ("loaded_at", TS)])
COMPETITION = _spec("keyword_competition_stats", [
    ("product_id", S), ("date", D), ("sov_top_competitors", F), ("top10_competitor_reviews_avg", F),
    ("ppc_intensity_score", F), ("parity_risk", B), ("loaded_at", TS)])
PRODUCTS = _spec("products", [
    ("product_id", S), ("asin", S, False), ("brand", S, False), ("title", S, False),
    ("category", S, False), ("first_instock_date", D, False)])
SCENARIOS = _spec("stress_test_configs", [
    ("scenario_name", S), ("cpc_multiplier", F, False), ("cvr_multiplier", F, False),
    ("asp_multiplier", F, False), ("freight_multiplier", F, False), ("fx_multiplier", F, False)],
    defaults=[("cpc_multiplier", 1.0), ("cvr_multiplier", 1.0), ("asp_multiplier", 1.0),
              ("freight_multiplier", 1.0), ("fx_multiplier", 1.0)])
PROFIT_LABELS = _spec("profit_labels", [
    ("product_id", S), ("date", D, False), ("net_profit_30d", F, False), ("profit_positive_30d", B, False)])

KEYWORDS = _spec("keywords", [("keyword", S), ("locale", S, False), ("marketplace", S, False), ("intent", S, False)])
MODEL_RUNS = _spec("model_runs", [
    ("run_id", S), ("run_ts", TS), ("data_cutoff_date", D), ("model_version", S), ("notes", S, False)])
PREDICTIONS = _spec("predictions", [
    ("run_id", S), ("product_id", S), ("date", D), ("p_profit", F), ("net_profit_p50", F, False), ("net_profit_p90", F, False),
    ("shap_top5_json", S, False), ("decision", S, False)])
# A search feed delivered as text files, without delivery times.
SEARCH_FEED = _spec("search_feed", [("product_id", S), ("keyword", S), ("date", D), ("search_volume", L)])

# The nine daily histories the feature snapshot is built from, in feed order.
HISTORY_TABLES: tuple[TableSpec, ...] = (
    SEARCH, REVIEWS, SOCIAL, PRICING, COSTS, FEES, PPC, READINESS, COMPETITION)
# Every raw table that validation and ingest cover.
RAW_TABLES: tuple[TableSpec, ...] = HISTORY_TABLES + (PRODUCTS, SCENARIOS, PROFIT_LABELS)
TABLES: dict[str, TableSpec] = {t.name: t for t in (*RAW_TABLES, KEYWORDS, MODEL_RUNS, PREDICTIONS)}

# The feature snapshot: one row per product at one cutoff, in this column order.
FEATURE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("product_id", S),
    ("trend_sum_30d", L), ("trend_sum_7d", L), ("trend_sum_3d", L),
    ("trend_pct_7_vs_30_norm", F), ("trend_pct_3_vs_7_norm", F), ("trend_accel_7to3", F),
    ("trend_slope_90d", F), ("seasonality_score_12m", F),
    ("rv_30d", F), ("rv_7d", F), ("rv_3d", F), ("rv_accel_7to3", F), ("rv_micro", F),
    ("social_sum_30d", L), ("social_sum_7d", L), ("social_sum_3d", L), ("social_accel_7to3", F),
    ("social_engagement_avg_30d", F), ("social_engagement_avg_7d", F), ("social_engagement_avg_3d", F),
    ("social_engagement_pct_7_vs_30", F), ("social_engagement_accel_7to3", F),
    ("social_burstiness_90d", F), ("social_half_life_90d", F),
    ("asp_7d", F), ("unit_margin_pre_ads", F), ("breakeven_cpc", F), ("cpc_p70", F), ("mos_cpc_ratio", F),
    ("cpc_delta_7d", F), ("cpc_delta_14d", F),
    ("readiness_images_ok", B), ("readiness_video_ok", B), ("readiness_coverage_ok", B),
    ("readiness_pass", B), ("readiness_cvr_uplift_pct", F), ("sov_top_competitors", F),
    ("p70_within_mos", B), ("date", D),
)
FEATURE_NAMES: list[str] = [n for n, _ in FEATURE_COLUMNS]
FEATURE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEATURE_COLUMNS])
