"""Rank statistics against plain ones, and reports worked out by hand. All rows are made up for the tests."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from product_signals.jobs import models
from product_signals.operators.ranks import area_under_curve, exact_median
from product_signals.plans import reports, snapshot
from product_signals.sources.schemas import FEATURE_NAMES
from product_signals.sources.tables import Tables

DAY = dt.date(2024, 5, 5)


def test_exact_median(spark):
    rng = random.Random(1)
    groups = {"odd": [3.0, 1.0, 2.0], "even": [4.0, 1.0, 2.0, 9.0], "one": [7.0], None: [1.0, 2.0], "ties": [5.0] * 3000 + [6.0] * 3000,
              "many": [rng.gauss(0, 1) for _ in range(9001)], "few values": [float(rng.randrange(4)) for _ in range(8000)]}
    rows = [(k, v) for k, vs in groups.items() for v in [*vs, None]] + [("none", None)]
    for accuracy in (100, 10_000):  # small enough to leave most values out, and not
        got = {r[0]: r[1] for r in exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", accuracy=accuracy).collect()}
        assert got == {k: statistics.median(vs) for k, vs in groups.items()}


def test_area_under_curve(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([round(rng.random(), 2), rng.random(), 0.5, None, float("nan"), 1.0, -3.0]), rng.choice([True, False, None])) for k in ("a", "b", None) for _ in range(300)]
    rows += [("only positives", 0.5, True)]

    def plain(of):
        found = [(s, y) for k, s, y in rows if k == of and s is not None and s == s and y is not None]
        wins = [(p > n) + (p == n) / 2 for p, y in found if y for n, z in found if not z]
        return round(sum(wins) / len(wins), 12) if wins else None
    got = area_under_curve(spark.createDataFrame(rows, "k string, s double, y boolean"), ["k"], "s", "y").collect()
    assert {r[0]: r[1] and round(r[1], 12) for r in got} == {k: plain(k) for k in ("a", "b", None, "only positives")}


def test_backtest_by_hand(spark):
    runs = spark.createDataFrame([("r", DAY, "v1"), ("empty", DAY, "v1")], "run_id string, data_cutoff_date date, model_version string")
    made = [("a", 0.8, 10.0, 20.0, " GO "), ("a", 0.8, 10.0, 20.0, " GO "), ("b", 0.2, 1.0, 2.0, "Go"), ("c", 0.8, None, None, "Monitor"), ("d", None, 5.0, 6.0, None)]
    predictions = spark.createDataFrame([("r", DAY, *m) for m in made], "run_id string, date date, product_id string, p_profit double, net_profit_p50 double, net_profit_p90 double, decision string")
    labels = spark.createDataFrame([("a", DAY, 15.0, True), ("b", DAY, -1.0, False), ("c", DAY, None, False), ("d", DAY, 5.0, True), ("b", None, 9.0, True)],
                                   "product_id string, date date, net_profit_30d double, profit_positive_30d boolean")
    got = {r["run_id"]: tuple(r)[3:] for r in reports.prediction_backtest(runs, predictions, labels).collect()}
    outcomes, brier, auc, p50, p90, go = got["r"]
    assert (outcomes, auc, go) == (3, 0.75, 7.0) and abs(brier - (0.04 + 0.04 + 0.64) / 3) < 1e-12 and (p50, p90) == (2 / 3, 1.0)
    assert got["empty"] == (0, None, None, None, None, None)


def test_intents_by_hand(spark):
    search = spark.createDataFrame([("p", k, DAY - dt.timedelta(days=d), v) for k, d, v in
                                    [("Shoe", 0, 5), (" shoe ", 29, 7), ("shoe", 30, 99), (" shoé", 1, 3), ("hat", 1, None), ("HAT", 1, -1)]],
                                   "product_id string, keyword string, date date, search_volume long")
    ppc = spark.createDataFrame([("p", "shoe", DAY, 1.0), ("q", "SHOE ", DAY, 3.0), ("q", "hat", DAY, None)], "product_id string, keyword string, date date, cpc_p70 double")
    listed = spark.createDataFrame([("shoe", "Buy"), ("SHOE", "buy "), ("shoe ", "gift"), ("shoé", " "), ("hat", None)], "keyword string, intent string")
    got = {r["intent"]: tuple(r)[1:] for r in reports.keyword_intent_demand(search, ppc, listed, DAY).collect()}
    assert got == {"buy": (12, 1, 1, 2.0), "gift": (12, 1, 1, 2.0), None: (2, 1, 2, None)}


def test_drift_by_hand(spark):
    rows = spark.createDataFrame([("a", DAY, 1.0, True), ("b", DAY, None, False), ("a", dt.date(2024, 5, 6), 4.0, None)], "product_id string, date date, asp_7d double, readiness_pass boolean")
    history = rows.select("*", *[F.lit(None).cast("double").alias(n) for n in reports.FEATURES if n not in rows.columns])
    got = {r["feature"]: tuple(r)[1:] for r in reports.feature_drift(history, DAY, dt.date(2024, 5, 6)).collect()}
    assert len(got) == 38 and got["asp_7d"] == (1.0, 4.0, 3.0, 0.5, 0.0, -0.5) and got["readiness_pass"] == (0.5, None, None, 0.0, 1.0, 1.0)
    assert got["cpc_p70"] == (None, None, None, 1.0, 1.0, 0.0)
    assert reports.feature_drift(history, DAY, dt.date(1999, 1, 1)).where("null_share_after IS NULL").count() == 38


def test_training_set_has_the_features_of_each_day(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = models.profit_training_set(spark, sf0001).where("date = DATE'2024-06-02'").collect()
    features = {r["product_id"]: r for r in snapshot.product_features(t, "2024-06-02").collect()}
    labels = {tuple(r) for r in t.profit_labels.where("date = DATE'2024-06-02' AND (net_profit_30d IS NOT NULL OR profit_positive_30d IS NOT NULL)").collect()}
    assert {(r["product_id"], r["date"], r["net_profit_30d"], r["profit_positive_30d"]) for r in rows} == {x for x in labels if x[0] in features} and rows
    for r in rows:
        for name in FEATURE_NAMES:
            a, b = r[name], features[r["product_id"]][name]
            assert a == b or abs(a - b) <= 1e-7 * max(1, abs(b)), name
