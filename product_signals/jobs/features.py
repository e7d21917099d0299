"""Batch jobs over one dataset folder: each takes ``(spark, base_dir)`` plus optional parameters
and returns a lazy DataFrame. ``base_dir`` holds one ``<table>.parquet`` per raw table.

The cutoff defaults to the latest search date; pass ``cutoff`` (a date or ISO string) to build
the features as of an earlier day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_FEATURES, DEFAULT_GATES, DEFAULT_READINESS, FeatureParams, GateParams, ReadinessParams
from ..operators.cutoff import as_date, earliest_date, latest_date, resolve_cutoff
from ..plans import economics, listing, reviews, search, snapshot, social
from ..sources.tables import Tables
from ..sources import conform


def _setup(spark: SparkSession, base_dir: str, cutoff=None):
    t = Tables(spark, base_dir)
    return t, resolve_cutoff(t.search, cutoff)


# --- cutoff -------------------------------------------------------------------------------

def resolve_cutoff_job(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """The as-of date of a run: the given date, else the latest search date."""
    _, c = _setup(spark, base_dir, cutoff)
    return spark.createDataFrame([(c,)], "cutoff date")


# --- search -------------------------------------------------------------------------------

def trend_sums(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return search.trend_sums(t.search, c)


def trend_momentum(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return search.trend_momentum(t.search, c)


def trend_slope_90d(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return search.trend_slope(t.search, c)


def seasonality_score_12m(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return search.seasonality_score(t.search, c)


def daily_search_rollup(spark, base_dir) -> DataFrame:
    return search.daily_search(Tables(spark, base_dir).search)


def top_accelerating_products(spark, base_dir, cutoff=None, k: int = 20) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return search.top_accelerating(t.search, c, k)


def rolling_trend_sums_daily(spark, base_dir, start=None, end=None) -> DataFrame:
    t = Tables(spark, base_dir)
    s = t.search
    start = as_date(start) or earliest_date(s)
    end = as_date(end) or latest_date(s)
    from ..operators import series
    daily = search.daily_search(s).select("product_id", "date", "daily_volume")
    return series.rolling_sums(daily, ["product_id"], "daily_volume", DEFAULT_FEATURES.short_windows, start, end,
                               names=[f"trend_sum_{n}d" for n in DEFAULT_FEATURES.short_windows])


def keyword_share_of_demand(spark, base_dir, cutoff=None) -> DataFrame:
    """Which keywords carry each product's 30-day search demand."""
    t, c = _setup(spark, base_dir, cutoff)
    return search.keyword_share_of_demand(t.search, c)


def distinct_keywords_approx(spark, base_dir) -> DataFrame:
    return search.distinct_keywords(Tables(spark, base_dir).search)


# --- reviews ------------------------------------------------------------------------------

def review_velocity(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return reviews.review_velocity(t.reviews, c)


def review_micro_delta(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return reviews.review_micro_delta(t.reviews, c)


# --- social -------------------------------------------------------------------------------

def social_sums(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.social_sums(t.social, c)


def engagement_means(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.engagement_means(t.social, c, has_engagement=t.social_has_engagement())


def daily_social_rollup(spark, base_dir) -> DataFrame:
    return social.daily_social(Tables(spark, base_dir).social)


def social_burstiness_90d(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.burstiness(t.social, c)


def social_burstiness_approx(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.burstiness(t.social, c, exact=False)


def social_half_life_90d(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.half_life(t.social, c, origin="first")


def social_half_life_from_cutoff(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return social.half_life(t.social, c, origin="cutoff", name="social_half_life_days")


def dense_social_calendar(spark, base_dir) -> DataFrame:
    return social.dense_calendar(Tables(spark, base_dir).social)


def rolling_social_sums_daily(spark, base_dir, start=None, end=None) -> DataFrame:
    s = Tables(spark, base_dir).social
    start = as_date(start) or earliest_date(s)
    end = as_date(end) or latest_date(s)
    return social.rolling_sums_daily(s, start, end)


# --- economics ----------------------------------------------------------------------------

def average_selling_price_7d(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.average_selling_price(t.pricing, c)


def latest_costs_as_of(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.latest_costs(t.costs, c)


def latest_fees_as_of(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.latest_fees(t.fees, c)


def latest_ppc_as_of(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.latest_ppc(t.ppc, c)


def unit_economics(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.unit_economics(t.costs, t.fees, t.pricing, t.ppc, c)


def cpc_asof_deltas(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return economics.cpc_asof_deltas(t.ppc, c)


def cpc_p70_asof_daily(spark, base_dir, start=None, end=None) -> DataFrame:
    p = Tables(spark, base_dir).ppc
    start = as_date(start) or earliest_date(p)
    end = as_date(end) or latest_date(p)
    return economics.cpc_p70_daily(p, start, end)


def distinct_products(spark, base_dir) -> DataFrame:
    """Products that have click-cost estimates, exactly as stored."""
    return Tables(spark, base_dir).ppc.select("product_id").distinct()


def scenario_stress_economics(spark, base_dir, cutoff=None, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    inputs = economics.economics_inputs(t.costs, t.fees, t.pricing, t.ppc, c)
    scenarios = conform.conform(t.read("stress_test_configs"), "stress_test_configs").valid
    return economics.scenario_stress(inputs, scenarios, params)


def scenario_threshold_gates(spark, base_dir, cutoff=None, gates: GateParams = DEFAULT_GATES,
                             params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Which products stay viable under each stress scenario: the screening gates applied to
    every product's repriced economics, with the share of scenarios passed."""
    return economics.scenario_gates(scenario_stress_economics(spark, base_dir, cutoff, params), gates)


# --- listing ------------------------------------------------------------------------------

def latest_readiness_as_of(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return listing.latest_readiness(t.readiness, c)


def readiness_checks(spark, base_dir, cutoff=None, readiness: ReadinessParams = DEFAULT_READINESS) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return listing.readiness_checks(t.readiness, c, readiness)


def latest_competition_as_of(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return listing.latest_competition(t.competition, c)


def competition_share(spark, base_dir, cutoff=None) -> DataFrame:
    t, c = _setup(spark, base_dir, cutoff)
    return listing.competition_share(t.competition, c)


# --- snapshot -----------------------------------------------------------------------------

def product_features_snapshot(spark, base_dir, cutoff=None, params: FeatureParams = DEFAULT_FEATURES,
                              readiness: ReadinessParams = DEFAULT_READINESS) -> DataFrame:
    """The 40-column point-in-time feature row per product."""
    return snapshot.product_features(Tables(spark, base_dir), cutoff, params, readiness)


def threshold_gates(spark, base_dir, cutoff=None, gates: GateParams = DEFAULT_GATES,
                    params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    return economics.threshold_gates(product_features_snapshot(spark, base_dir, cutoff, params), gates)
