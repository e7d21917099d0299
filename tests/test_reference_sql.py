"""Each batch job against its reference SQL in DuckDB over the same Parquet tables, on the
regular test data and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from product_signals.jobs import features, publish, storage
from product_signals.plans import economics, listing, reviews, search, snapshot, social
from product_signals.sources import conform_sql
import helpers

CASES = [
    (features.resolve_cutoff_job, search.RESOLVE_CUTOFF_SQL),
    (features.trend_sums, search.TREND_SUMS_SQL),
    (features.trend_momentum, search.TREND_MOMENTUM_SQL),
    (features.trend_slope_90d, search.TREND_SLOPE_SQL),
    (features.seasonality_score_12m, search.SEASONALITY_SQL),
    (features.daily_search_rollup, search.DAILY_SEARCH_ROLLUP_SQL),
    (features.top_accelerating_products, search.TOP_ACCELERATING_SQL),
    (features.rolling_trend_sums_daily, search.ROLLING_TREND_SUMS_SQL),
    (features.distinct_keywords_approx, search.DISTINCT_KEYWORDS_SQL),
    (features.keyword_share_of_demand, search.KEYWORD_SHARE_SQL),
    (features.review_velocity, reviews.REVIEW_VELOCITY_SQL),
    (features.review_micro_delta, reviews.REVIEW_MICRO_DELTA_SQL),
    (features.social_sums, social.SOCIAL_SUMS_SQL),
    (features.engagement_means, social.ENGAGEMENT_MEANS_SQL),
    (features.daily_social_rollup, social.DAILY_SOCIAL_ROLLUP_SQL),
    (features.social_burstiness_90d, social.SOCIAL_BURSTINESS_SQL),
    (features.social_half_life_90d, social.SOCIAL_HALF_LIFE_SQL),
    (features.social_half_life_from_cutoff, social.SOCIAL_HALF_LIFE_FROM_CUTOFF_SQL),
    (features.dense_social_calendar, social.DENSE_SOCIAL_CALENDAR_SQL),
    (features.rolling_social_sums_daily, social.ROLLING_SOCIAL_SUMS_SQL),
    (features.average_selling_price_7d, economics.AVERAGE_SELLING_PRICE_SQL),
    (features.latest_costs_as_of, economics.LATEST_COSTS_SQL),
    (features.latest_fees_as_of, economics.LATEST_FEES_SQL),
    (features.latest_ppc_as_of, economics.LATEST_PPC_SQL),
    (features.unit_economics, economics.UNIT_ECONOMICS_SQL),
    (features.cpc_asof_deltas, economics.CPC_ASOF_DELTAS_SQL),
    (features.cpc_p70_asof_daily, economics.CPC_P70_ASOF_DAILY_SQL),
    (features.distinct_products, economics.DISTINCT_PRODUCTS_SQL),
    (features.scenario_stress_economics, economics.SCENARIO_STRESS_SQL),
    (features.scenario_threshold_gates, economics.SCENARIO_GATES_SQL),
    (features.latest_readiness_as_of, listing.LATEST_READINESS_SQL),
    (features.readiness_checks, listing.READINESS_CHECKS_SQL),
    (features.latest_competition_as_of, listing.LATEST_COMPETITION_SQL),
    (features.competition_share, listing.COMPETITION_SHARE_SQL),
    (features.product_features_snapshot, snapshot.PRODUCT_FEATURES_SQL),
    (features.threshold_gates, snapshot.THRESHOLD_GATES_SQL),
    (publish.snapshot_preview, snapshot.SNAPSHOT_PREVIEW_SQL),
    (publish.feature_history_upsert, snapshot.FEATURE_HISTORY_UPSERT_SQL),
    (storage.schema_reject_report, conform_sql.SCHEMA_REJECT_REPORT_SQL),
    (storage.raw_history_ingest, conform_sql.RAW_HISTORY_INGEST_SQL),
    (storage.merge_search_history_increment, storage.MERGE_SEARCH_HISTORY_SQL),
] + [(getattr(storage, name), sql) for name, sql in conform_sql.CONFORM_SQL.items()]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    helpers.assert_same_rows(job(spark, sf001), helpers.duck_rows(sql, sf001), rel=1e-7, abs_=1e-9)


ODD = [features.product_features_snapshot, features.rolling_trend_sums_daily, features.cpc_asof_deltas,
       features.cpc_p70_asof_daily, features.rolling_social_sums_daily, features.dense_social_calendar,
       features.keyword_share_of_demand,
       features.review_velocity, storage.merge_search_history_increment, storage.raw_history_ingest]


@pytest.mark.parametrize("job", ODD, ids=[j.__name__ for j in ODD])
def test_odd_rows_match_reference_sql(spark, odd_dir, job):
    sql = dict((c[0], c[1]) for c in CASES)[job]
    helpers.assert_same_rows(job(spark, odd_dir), helpers.duck_rows(sql, odd_dir), rel=1e-7, abs_=1e-9)


def test_earlier_cutoff(spark, sf001):
    got = features.product_features_snapshot(spark, sf001, cutoff="2024-10-31")
    sql = snapshot.features_sql_at("DATE '2024-10-31'")
    helpers.assert_same_rows(got, helpers.duck_rows(sql, sf001), rel=1e-7, abs_=1e-9)
