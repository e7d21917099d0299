"""Hand-worked feature cases: one product, cutoff 2024-03-31, values made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from product_signals.config import ReadinessParams
from product_signals.functions import economics as econ_fn
from product_signals.jobs import features
from product_signals.plans import economics, listing, reviews, search, snapshot, social
from product_signals.sources.tables import Tables
from tables import d, frame, write_dataset

C = dt.date(2024, 3, 31)
P = "P0000000001"


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def approx(v, rel=1e-6):
    return pytest.approx(v, rel=rel)


def search_rows(spark, items):
    return frame(spark, "search_trend_history",
                 [{"product_id": P, "keyword": kw, "date": day, "search_volume": v} for day, kw, v in items])


def test_trend_sums_and_momentum(spark):
    s = search_rows(spark, [("03-01", "a", 1000), ("03-02", "a", 30), ("03-25", "a", 14), ("03-29", "a", 4),
                            ("03-29", "b", 2), ("04-01", "a", 999)])
    r = one(search.trend_sums(s, C).join(search.trend_momentum(s, C), "product_id"))
    assert (r["trend_sum_30d"], r["trend_sum_7d"], r["trend_sum_3d"]) == (50, 20, 6)
    assert r["trend_pct_7_vs_30_norm"] == approx(1.714286)
    assert r["trend_pct_3_vs_7_norm"] == approx(0.7)
    assert r["trend_accel_7to3"] == approx(0.408333)


def test_empty_short_windows_are_null(spark):
    r = one(search.trend_momentum(search_rows(spark, [("03-10", "a", 5)]), C)
            .join(search.trend_sums(search_rows(spark, [("03-10", "a", 5)]), C), "product_id"))
    assert (r["trend_sum_30d"], r["trend_sum_7d"], r["trend_sum_3d"]) == (5, None, None)
    assert r["trend_pct_7_vs_30_norm"] is None and r["trend_accel_7to3"] is None


def test_zero_volume_gives_null_ratios_and_null_volume_counts_zero(spark):
    s = search_rows(spark, [("03-31", "a", 0), ("03-31", "b", None)])
    r = one(search.trend_sums(s, C).join(search.trend_momentum(s, C), "product_id"))
    assert (r["trend_sum_30d"], r["trend_sum_7d"], r["trend_sum_3d"]) == (0, 0, 0)
    assert r["trend_pct_7_vs_30_norm"] is None and r["trend_pct_3_vs_7_norm"] is None


def test_repeated_rows_each_count(spark):
    s = search_rows(spark, [("03-30", "a", 5), ("03-30", "a", 5)])
    assert one(search.trend_sums(s, C))["trend_sum_3d"] == 10


def test_slope(spark):
    s = search_rows(spark, [("03-20", "a", 10), ("03-21", "a", 12), ("03-24", "a", 18)])
    assert one(search.trend_slope(s, C))["trend_slope_90d"] == approx(2.0)
    assert one(search.trend_slope(search_rows(spark, [("03-20", "a", 10)]), C))["trend_slope_90d"] is None


@pytest.mark.parametrize("totals,expected", [((10, 20, 60), 3.0), ((10, 20), None), ((0, 0, 5), None)])
def test_seasonality(spark, totals, expected):
    months = ["2024-01-15", "2024-02-15", "2024-03-15"][-len(totals):]
    s = search_rows(spark, [(m, "a", v) for m, v in zip(months, totals)])
    got = one(search.seasonality_score(s, C))["seasonality_score_12m"]
    assert got == (approx(expected) if expected is not None else None)


def test_review_velocity_and_micro(spark):
    r = frame(spark, "review_history", [{"product_id": P, "date": day, "total_reviews": v}
                                        for day, v in [("03-25", 10), ("03-27", 13), ("03-31", 19)]])
    v = one(reviews.review_velocity(r, C))
    assert v["rv_7d"] == approx(4.5) and v["rv_3d"] == 0.0 and v["rv_accel_7to3"] == 0.0
    assert one(reviews.review_micro_delta(r, C))["rv_micro"] == 6.0


def test_review_micro_repeat_of_last_row_is_zero(spark):
    r = frame(spark, "review_history", [{"product_id": P, "date": "03-01", "total_reviews": 5},
                                        {"product_id": P, "date": "03-20", "total_reviews": 9},
                                        {"product_id": P, "date": "03-20", "total_reviews": 9}])
    assert one(reviews.review_micro_delta(r, C))["rv_micro"] == 0.0


def social_rows(spark, items, drop=()):
    return frame(spark, "social_mention_history",
                 [{"product_id": P, "date": day, "tiktok_mentions": v, "ig_mentions": 0, "yt_mentions": None,
                   "reddit_mentions": 0, "engagement_rate": 0.1} for day, v in items], drop=drop)


def test_burstiness_half_life_and_calendar(spark):
    s = social_rows(spark, [("03-22", 1), ("03-25", 1), ("03-30", 8)])
    assert one(social.burstiness(s, C))["social_burstiness_90d"] == approx(8.0)
    assert one(social.half_life(s, C))["social_half_life_90d"] == 8.0
    assert one(social.half_life(s, C, origin="cutoff", name="h"))["h"] == 1.0
    cal = social.dense_calendar(s).orderBy("date").collect()
    assert len(cal) == 9 and sum(r["observed"] for r in cal) == 3 and sum(r["daily_mentions"] for r in cal) == 10


def test_burstiness_median_averages_middle_pair(spark):
    s = social_rows(spark, [("03-10", 1), ("03-11", 2), ("03-12", 3), ("03-13", 10)])
    assert one(social.burstiness(s, C))["social_burstiness_90d"] == approx(4.0)
    approx_med = one(social.burstiness(s, C, exact=False))["social_burstiness_90d"]
    assert approx_med in (approx(5.0), approx(10.0 / 3.0))


def test_engagement_absent_column_gives_nulls(spark, tmp_path):
    root = write_dataset(spark, str(tmp_path), {
        "search_trend_history": [{"product_id": P, "keyword": "a", "date": "03-30", "search_volume": 3}],
        "social_mention_history": [{"product_id": P, "date": "03-30", "tiktok_mentions": 2}]},
        drop={"social_mention_history": ("engagement_rate",)})
    t = Tables(spark, root)
    assert not t.social_has_engagement()
    r = one(snapshot.product_features(t, C))
    assert r["social_sum_3d"] == 2
    for c in ("social_engagement_avg_30d", "social_engagement_avg_7d", "social_engagement_avg_3d",
              "social_engagement_pct_7_vs_30", "social_engagement_accel_7to3"):
        assert r[c] is None


def ppc_rows(spark, items):
    return frame(spark, "ppc_estimates", [{"product_id": P, "date": day, "keyword": kw, "cpc_p70": v}
                                          for day, kw, v in items])


def test_cpc_deltas(spark):
    p = ppc_rows(spark, [("03-10", "k", 1.0), ("03-20", "k", 1.25), ("03-30", "k", 2.0)])
    r = one(economics.cpc_asof_deltas(p, C))
    assert r["cpc_delta_7d"] == approx(0.75) and r["cpc_delta_14d"] == approx(1.0)


def test_keyword_tie_greatest_keyword_wins(spark):
    p = ppc_rows(spark, [("03-30", "kw1", 2.0), ("03-30", "kw2", 1.5)])
    assert one(economics.latest_ppc(p, C))["cpc_p70"] == 1.5
    r = one(economics.cpc_asof_deltas(p, C))
    assert r["cpc_p70_now"] == 1.5 and r["cpc_delta_7d"] is None and r["cpc_delta_14d"] is None


def test_latest_row_is_taken_whole_and_ignores_future(spark):
    costs = frame(spark, "costs", [
        {"product_id": P, "date": "03-20", "cogs": 10.0, "landed": 8.0, "freight": 1.0, "duties": 1.0,
         "returns_cost": 0.2, "promo_drag": 0.3},
        {"product_id": P, "date": "03-30", "cogs": 7.0, "landed": None, "freight": 1.0, "duties": 1.0,
         "returns_cost": 0.2, "promo_drag": 0.3},
        {"product_id": P, "date": "04-05", "cogs": 99.0, "landed": 99.0, "freight": 1.0, "duties": 1.0,
         "returns_cost": 0.2, "promo_drag": 0.3}])
    r = one(economics.latest_costs(costs, C))
    assert r["cogs"] == 7.0 and r["landed"] is None


def test_economics_without_cost_row(spark, tmp_path):
    root = write_dataset(spark, str(tmp_path), {
        "search_trend_history": [{"product_id": P, "keyword": "a", "date": "03-30", "search_volume": 3}],
        "marketplace_pricing": [{"product_id": P, "date": "03-30", "marketplace": "m", "price": 20.0}],
        "ppc_estimates": [{"product_id": P, "date": d, "keyword": "k", "cpc_p70": v}
                          for d, v in [("03-10", 1.0), ("03-30", 2.0)]]})
    r = one(snapshot.product_features(Tables(spark, root), C))
    for c in ("asp_7d", "unit_margin_pre_ads", "breakeven_cpc", "cpc_p70", "mos_cpc_ratio"):
        assert r[c] is None
    assert r["cpc_delta_14d"] == approx(1.0) and r["p70_within_mos"] is False


def test_spine_needs_a_search_row_in_30_days(spark, tmp_path):
    root = write_dataset(spark, str(tmp_path), {
        "search_trend_history": [{"product_id": P, "keyword": "a", "date": "03-01", "search_volume": 3}]})
    assert snapshot.product_features(Tables(spark, root), C).count() == 0


@pytest.mark.parametrize("images,video,coverage,expected", [
    (7, True, 0.9, (True, True, True, True, 0.05)),
    (6, True, 0.95, (False, True, True, False, 0.05)),
    (8, False, 0.95, (True, False, True, False, 0.0)),
    (6, True, None, (False, True, None, None, 0.05)),
    (None, None, 0.95, (False, False, True, False, 0.0)),
])
def test_readiness_truth_table(spark, images, video, coverage, expected):
    r = frame(spark, "retail_readiness_scores", [{"product_id": P, "date": "03-01", "images_count": images,
                                                 "has_video": video, "keyword_coverage_pct": coverage}])
    got = one(listing.readiness_checks(r, C))
    assert (got["readiness_images_ok"], got["readiness_video_ok"], got["readiness_coverage_ok"],
            got["readiness_pass"]) == expected[:4]
    assert got["readiness_cvr_uplift_pct"] == approx(expected[4]) if expected[4] else got["readiness_cvr_uplift_pct"] == 0.0


def test_no_readiness_row_gives_nulls(spark, tmp_path):
    root = write_dataset(spark, str(tmp_path), {
        "search_trend_history": [{"product_id": P, "keyword": "a", "date": "03-30", "search_volume": 3}]})
    r = one(snapshot.product_features(Tables(spark, root), C))
    assert all(r[c] is None for c in ("readiness_images_ok", "readiness_video_ok", "readiness_coverage_ok",
                                      "readiness_pass", "readiness_cvr_uplift_pct"))


def _eval(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_formula_cases(spark):
    lit = F.lit
    m1 = econ_fn.unit_margin(lit(25.0), F.coalesce(lit(8.0), lit(10.0)), lit(4.0), lit(0.15), lit(0.2), lit(0.3))
    assert _eval(spark, m1) == approx(8.75)
    m2 = econ_fn.unit_margin(lit(20.0), F.coalesce(lit(None).cast("double"), lit(7.0)), lit(3.0), lit(0.10),
                             lit(0.1), lit(0.2))
    assert _eval(spark, m2) == approx(7.7)
    null = lit(None).cast("double")
    assert _eval(spark, econ_fn.breakeven_cpc(lit(8.0), lit(0.05))) == approx(0.4)
    assert _eval(spark, econ_fn.breakeven_cpc(null, lit(0.05))) is None
    assert _eval(spark, econ_fn.breakeven_cpc(lit(8.0), null)) is None
    assert _eval(spark, econ_fn.breakeven_cpc(lit(8.0), lit(0.0))) is None
    mos = econ_fn.mos_cpc_ratio(econ_fn.breakeven_cpc(lit(8.0), lit(0.05)), lit(0.3))
    assert _eval(spark, mos) == approx(1.066667)
    assert _eval(spark, econ_fn.mos_cpc_ratio(econ_fn.breakeven_cpc(null, lit(0.05)), lit(0.3))) is None
    assert _eval(spark, econ_fn.mos_cpc_ratio(econ_fn.breakeven_cpc(lit(8.0), lit(0.05)), lit(0.0))) is None


def test_jobs_take_readiness_limits(spark, sf0001):
    lenient = features.readiness_checks(spark, sf0001, readiness=ReadinessParams(min_images=0, require_video=False, keyword_coverage_min=None))
    rows = lenient.select("readiness_video_ok", "readiness_coverage_ok", "readiness_pass").distinct().collect()
    assert [tuple(r) for r in rows] == [(True, None, None)]


def test_social_sums_acceleration_and_engagement(spark):
    s = frame(spark, "social_mention_history", [
        {"product_id": P, "date": "03-01", "tiktok_mentions": 500, "engagement_rate": 0.9},  # a day before the windows
        {"product_id": P, "date": "03-02", "tiktok_mentions": 10, "yt_mentions": 5, "reddit_mentions": 5, "engagement_rate": 0.02},
        {"product_id": P, "date": "03-25", "tiktok_mentions": 14, "engagement_rate": 0.05},
        {"product_id": P, "date": "03-30", "ig_mentions": 7},
        {"product_id": P, "date": "03-31", "tiktok_mentions": 7, "engagement_rate": 0.08},
        {"product_id": P, "date": "04-01", "tiktok_mentions": 999, "engagement_rate": 0.9}])
    r = one(social.social_sums(s, C))
    assert (r["social_sum_30d"], r["social_sum_7d"], r["social_sum_3d"]) == (48, 28, 14)
    assert r["social_accel_7to3"] == approx(14 / 12)
    r = one(social.engagement_means(s, C))
    assert [r[f"social_engagement_avg_{n}d"] for n in (30, 7, 3)] == approx([0.05, 0.065, 0.08])
    assert (r["social_engagement_pct_7_vs_30"], r["social_engagement_accel_7to3"]) == (approx(1.3), approx(1.230769))


def test_average_selling_price_counts_every_marketplace(spark):
    rows = [("03-24", 100.0, True), ("03-25", 10.0, True), ("03-25", 20.0, False), ("03-31", None, True), ("03-31", 33.0, None), ("04-01", 500.0, True)]
    p = frame(spark, "marketplace_pricing", [{"product_id": P, "date": day, "price": price, "in_stock": stock} for day, price, stock in rows])
    assert one(economics.average_selling_price(p, C))["asp_7d"] == approx(21.0)


def test_latest_fees_and_competition(spark):
    later = dt.datetime(2024, 4, 9, tzinfo=dt.timezone.utc)
    fees = frame(spark, "fulfilment_fees", [{"product_id": P, "date": "01-05", "fba_fee": 3.0}, {"product_id": P, "date": "03-20", "fba_fee": 5.0, "loaded_at": later},
                                            {"product_id": P, "date": "03-20", "fba_fee": 6.0}, {"product_id": P, "date": "04-02", "fba_fee": 9.0}])
    assert one(economics.latest_fees(fees, C))["fba_fee"] == 5.0  # of two rows on one day, the one delivered last
    stats = frame(spark, "keyword_competition_stats", [{"product_id": P, "date": day, "sov_top_competitors": v} for day, v in (("03-10", 0.9), ("03-30", 0.4), ("04-05", 0.1))])
    assert one(listing.competition_share(stats, C))["sov_top_competitors"] == 0.4
